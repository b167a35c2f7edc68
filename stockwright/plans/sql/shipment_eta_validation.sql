SELECT id, eat_date, if(year(parsed) >= 1900, parsed, NULL) AS eta,
       CASE WHEN ifnull(trim(eat_date, ' '), '') = '' THEN 'missing'
            WHEN eta IS NULL THEN 'invalid'
            WHEN eta < shipping_date THEN 'before_shipping'
            ELSE 'ok' END AS status
FROM (
    SELECT *, regexp_replace(trim(eat_date, ' '), ' \d\d:\d\d:\d\d$', '') AS bare,
           if(regexp_full_match(bare, '\d{4}\D\d\d?\D\d\d?日?'),
              try_strptime(bare, ['%Y-%m-%d', '%Y/%m/%d', '%Y年%m月%d日'])::DATE, NULL) AS parsed
    FROM shipping_order_info
)
