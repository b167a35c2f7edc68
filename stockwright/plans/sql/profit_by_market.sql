SELECT *, if(net_sales_amount > 0, marketplace_profit::DOUBLE / net_sales_amount::DOUBLE, NULL) AS margin,
       rank() OVER (PARTITION BY sku_no ORDER BY marketplace_profit DESC)::INT AS market_rank
FROM (
    SELECT sku_no, marketplace, country, count(*) AS profit_rows, count(DISTINCT platform_order_no) AS order_count,
           ifnull(sum(sales_income_gmv), 0)::DECIMAL(28,2) AS sales_income_gmv,
           ifnull(sum(net_sales_amount), 0)::DECIMAL(28,2) AS net_sales_amount,
           ifnull(sum(gross_profit_amount), 0)::DECIMAL(28,2) AS gross_profit_amount,
           ifnull(sum(marketplace_profit), 0)::DECIMAL(28,2) AS marketplace_profit
    FROM profit_info
    WHERE sku_no IS NOT NULL
    GROUP BY sku_no, marketplace, country
)
