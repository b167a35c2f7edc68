-- uses: sourced_orders
SELECT sku_no, currency, row_number() OVER ranked AS spend_rank, recommended_qty, order_cost,
       sum(order_cost) OVER ranked AS cumulative_cost,
       2 * sum(order_cost) OVER ranked <= sum(order_cost) OVER (PARTITION BY currency) AS funded
FROM sourced_orders
WHERE purchase_price > 0 AND currency IS NOT NULL
WINDOW ranked AS (PARTITION BY currency ORDER BY urgency, profit DESC, sku_no)
