-- uses: ranked_report
SELECT row_number() OVER (ORDER BY position) AS position, priority, sku_no,
       left(replace(ifnull(sku_name, ''), '|', '/'), 48) AS name,
       daily_sales, coverage_days, recommended_qty, supplier_moq, aged_365_qty,
       left(replace(ifnull(supplier_name, ''), '|', '/'), 32) AS supplier
FROM (FROM ranked_report WHERE recommended_qty > 0 ORDER BY position LIMIT 30)
