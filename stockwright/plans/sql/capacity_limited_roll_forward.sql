-- uses: sku_replenishment, sku_capacities, planning_months
WITH RECURSIVE monthly AS (
    SELECT sku_no, step, month, greatest(supplier_moq, 1) AS pack, production_capacity,
           ceil(sales_qty * day(last_day(month)) / 60)::BIGINT AS demand, ceil(sales_qty * safety_days / 60) AS buffer
    FROM sku_replenishment LEFT JOIN sku_capacities USING (sku_no), planning_months
),
rolled (sku_no, step, month, opening_qty, demand_qty, order_qty, lost_qty, closing_qty) AS (
    SELECT sku_no, 0::BIGINT, NULL::DATE, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, greatest(0, stock_position_qty)
    FROM sku_replenishment WHERE sales_qty > 0
    UNION ALL
    SELECT monthly.sku_no, monthly.step, monthly.month, closing_qty, demand,
           least(ceil(greatest(0, demand + buffer - closing_qty) / pack), production_capacity // pack)::BIGINT * pack
               AS ordered,
           greatest(0, demand - closing_qty - ordered) AS lost,
           closing_qty + ordered - demand + lost
    FROM rolled JOIN monthly ON monthly.sku_no = rolled.sku_no AND monthly.step = rolled.step + 1
)
SELECT * EXCLUDE (step) FROM rolled WHERE step > 0
