-- uses: profit_pairs
SELECT sku_no,
       ifnull(sum(net_sales_amount), 0)::DECIMAL(28,2) AS net_sales_amount,
       ifnull(sum(gross_profit_amount), 0)::DECIMAL(28,2) AS gross_profit_amount,
       ifnull(sum(marketplace_profit), 0)::DECIMAL(28,2) AS marketplace_profit,
       avg(gross_profit_rate) FILTER (gross_profit_rate <> 0) AS avg_gross_profit_rate,
       avg(marketplace_profit_rate) FILTER (marketplace_profit_rate <> 0) AS avg_marketplace_profit_rate
FROM profit_pairs
GROUP BY sku_no
