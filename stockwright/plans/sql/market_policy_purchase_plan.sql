-- uses: sku_replenishment, window_lines
WITH markets AS (
    SELECT sku_no, marketplace, country, ifnull(sum(sales_qty), 0)::BIGINT AS qty FROM window_lines GROUP BY ALL
),
weighed AS (
    SELECT *,
           CASE WHEN marketplace = 'Zelvo' AND country = 'US' THEN [60, 21]
                WHEN country = 'JP' THEN [30, 21]
                WHEN marketplace = 'Webshop' THEN [30, 7]
                ELSE [target_days, safety_days] END AS policy,
           qty * (lead_time_days + policy[1] + policy[2]) AS weight, greatest(weight, 0) AS claim,
           greatest(supplier_moq, 1) AS pack
    FROM markets JOIN sku_replenishment USING (sku_no)
    WHERE sales_qty > 0
),
summed AS (
    SELECT *,
           greatest(0, ceil(sum(weight) OVER sku / 60) + promo_planned_qty - stock_position_qty) AS need,
           sum(claim) OVER (sku ORDER BY marketplace NULLS FIRST, country NULLS FIRST) AS so_far,
           greatest(sum(claim) OVER sku, 1) AS overall
    FROM weighed WINDOW sku AS (PARTITION BY sku_no)
)
SELECT sku_no, marketplace, country, qty AS sales_qty, policy[1] AS target_days, policy[2] AS safety_days,
       ceil(need / pack)::BIGINT * pack AS sku_order_qty,
       (sku_order_qty * so_far // overall - sku_order_qty * (so_far - claim) // overall)::BIGINT AS order_qty
FROM summed
