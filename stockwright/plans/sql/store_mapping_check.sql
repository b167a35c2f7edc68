SELECT store_name, marketplace, country,
       CASE WHEN NOT EXISTS (FROM store_info WHERE store_info.store_name = sold.store_name) THEN 'unknown_store'
            WHEN variants IS NULL THEN 'mismatch'
            WHEN variants > 1 THEN 'ambiguous'
            WHEN a_group IS NULL THEN 'no_group'
            ELSE 'ok' END AS status,
       line_count, sales_qty
FROM (
    SELECT store_name, marketplace, country, count(*) AS line_count, ifnull(sum(sales_qty), 0)::BIGINT AS sales_qty
    FROM sales_info GROUP BY ALL
) sold
LEFT JOIN (
    SELECT store_name, marketplace, country, count(DISTINCT [bu_group]) AS variants, max(bu_group) AS a_group
    FROM store_info GROUP BY ALL
) USING (store_name, marketplace, country)
