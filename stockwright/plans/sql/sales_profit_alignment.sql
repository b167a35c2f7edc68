SELECT platform_order_no,
       CASE WHEN profit.n IS NULL THEN 'sales_only'
            WHEN sales.n IS NULL THEN 'profit_only'
            WHEN sales.skus <> profit.skus THEN 'sku_mismatch'
            WHEN sales.n <> profit.n THEN 'count_mismatch'
            ELSE 'aligned' END AS status,
       ifnull(sales.n, 0) AS sales_lines, ifnull(profit.n, 0) AS profit_rows, sales_date, sales_qty, marketplace_profit
FROM (
    SELECT platform_order_no, count(*) AS n, list_sort(list_distinct(list(sku_no))) AS skus,
           min(sales_date) AS sales_date, ifnull(sum(sales_qty), 0)::BIGINT AS sales_qty
    FROM sales_info GROUP BY platform_order_no
) sales
FULL JOIN (
    SELECT platform_order_no, count(*) AS n, list_sort(list_distinct(list(sku_no))) AS skus,
           ifnull(sum(marketplace_profit), 0)::DECIMAL(28,2) AS marketplace_profit
    FROM profit_info GROUP BY platform_order_no
) profit USING (platform_order_no)
WHERE platform_order_no IS NOT NULL
