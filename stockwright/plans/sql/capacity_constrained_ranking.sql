-- uses: sourced_orders
SELECT sku_no, supplier_name, row_number() OVER ranked AS supplier_rank, recommended_qty,
       (sum(recommended_qty) OVER ranked)::BIGINT AS cumulative_qty, capacity,
       ifnull(cumulative_qty <= capacity, true) AS within_capacity
FROM sourced_orders
LEFT JOIN (
    SELECT supplier_name, max(production_capacity) AS capacity
    FROM purchase_order_info WHERE production_capacity > 0 GROUP BY supplier_name
) USING (supplier_name)
WHERE supplier_name IS NOT NULL
WINDOW ranked AS (PARTITION BY supplier_name ORDER BY urgency, profit DESC, sku_no)
