-- uses: monthly_replenishment_plan, current_skus
WITH rates AS (
    SELECT * FROM exchange_rate_info WHERE rate > 0 AND rate_date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY currency, rate_date)
),
prices AS (
    SELECT sales_group, sku_no, sum(sales_amount::DOUBLE * rate::DOUBLE) / sum(sales_qty) AS price
    FROM grouped_lines line
    ASOF JOIN rates ON line.currency = rates.currency AND sales_date >= rate_date
    JOIN settings ON sales_date > as_of - lookback
    WHERE sales_qty > 0 AND sales_amount IS NOT NULL
    GROUP BY ALL
),
costs AS (
    SELECT sku_no, round(purchase_price::DECIMAL(30,2) * rate, 2) AS unit_cost
    FROM (SELECT current_skus.*, as_of FROM current_skus, settings) sku
    ASOF JOIN rates ON sku.currency = rates.currency AND as_of >= rate_date
)
SELECT sales_group, month, sum(forecast_qty) AS forecast_qty, sum(order_qty)::BIGINT AS order_qty,
       ifnull(sum(forecast_qty * price), 0) AS revenue, count(*) - count(price) AS unpriced_skus,
       ifnull(sum(order_qty * unit_cost) FILTER (unit_cost > 0), 0)::DECIMAL(38,2) AS purchase_cost,
       sum(if(unit_cost > 0, 0, order_qty))::BIGINT AS uncosted_qty
FROM monthly_replenishment_plan LEFT JOIN prices USING (sales_group, sku_no) LEFT JOIN costs USING (sku_no)
GROUP BY sales_group, month
