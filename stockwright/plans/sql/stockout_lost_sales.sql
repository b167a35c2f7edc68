-- uses: settings, sku_snapshots
WITH days AS (
    SELECT period.sku_no, sales_date, ifnull(arg_max(inventory_qty, snapshot_date) <= 0, false) AS is_out
    FROM (SELECT sku_no, as_of - unnest(range(180))::INT AS sales_date
          FROM (SELECT DISTINCT sku_no FROM sku_snapshots), settings) period
    LEFT JOIN sku_snapshots ON sku_snapshots.sku_no = period.sku_no AND snapshot_date <= sales_date
    GROUP BY period.sku_no, sales_date
)
SELECT sku_no, (count(*) FILTER (is_out))::INT AS out_days, (count(*) FILTER (is_out AND NOT was_out))::INT AS spells,
       ifnull(sum(qty) FILTER (NOT is_out), 0)::BIGINT AS in_stock_qty,
       greatest(0, in_stock_qty) * out_days / nullif(180 - out_days, 0) AS lost_qty
FROM (SELECT *, lag(is_out, 1, false) OVER (PARTITION BY sku_no ORDER BY sales_date) AS was_out FROM days)
LEFT JOIN (SELECT sku_no, sales_date, sum(sales_qty) AS qty FROM sales_info GROUP BY ALL) USING (sku_no, sales_date)
GROUP BY sku_no
HAVING out_days > 0
