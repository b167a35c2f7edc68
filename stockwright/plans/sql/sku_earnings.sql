-- uses: window_lines
SELECT sku_no, sum(net_sales_amount)::DECIMAL(28,2) AS net_sales_amount,
       ifnull(sum(marketplace_profit), 0)::DECIMAL(28,2) AS marketplace_profit
FROM profit_info SEMI JOIN window_lines USING (platform_order_no, sku_no)
GROUP BY sku_no
HAVING sum(net_sales_amount) > 0
