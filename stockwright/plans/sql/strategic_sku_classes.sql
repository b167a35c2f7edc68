-- uses: sku_earnings
SELECT sku_no, net_sales_amount, marketplace_profit, sales_rank, so_far / everything AS cumulative_share,
       CASE WHEN so_far - net_sales_amount < 0.8 * everything THEN 'A'
            WHEN so_far - net_sales_amount < 0.95 * everything THEN 'B'
            ELSE 'C' END AS value_class
FROM (
    SELECT *, row_number() OVER ranked AS sales_rank, sum(net_sales_amount) OVER ranked AS so_far,
           sum(net_sales_amount) OVER () AS everything
    FROM sku_earnings
    WINDOW ranked AS (ORDER BY net_sales_amount DESC, sku_no)
)
