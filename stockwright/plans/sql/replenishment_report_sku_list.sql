-- uses: ranked_report
SELECT row_number() OVER (ORDER BY position) AS position, * EXCLUDE (position)
FROM (FROM ranked_report WHERE sku_no IN (SELECT sku_no FROM sku_promotion_info) ORDER BY position LIMIT 100)
