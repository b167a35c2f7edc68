-- uses: all_skus, likely_skus
SELECT sku_no, ifnull(sold.n, 0) AS sales_lines, ifnull(stocked.n, 0) AS inventory_rows,
       ifnull(sold.qty, 0)::BIGINT AS sales_qty, ifnull(stocked.qty, 0)::BIGINT AS inventory_qty,
       last_sales_date, likely_sku_no
FROM (FROM all_skus EXCEPT SELECT sku_no FROM sku_info)
LEFT JOIN (
    SELECT sku_no, count(*) AS n, sum(sales_qty) AS qty, max(sales_date) AS last_sales_date FROM sales_info GROUP BY sku_no
) sold USING (sku_no)
LEFT JOIN (SELECT sku_no, count(*) AS n, sum(inventory_qty) AS qty FROM sku_inventory_info GROUP BY sku_no) stocked
    USING (sku_no)
LEFT JOIN likely_skus ON code = sku_no
