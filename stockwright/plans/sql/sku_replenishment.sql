-- uses: decided_cases
SELECT sku_no, as_of_date, sales_qty, saleable_qty, stock_position_qty, lead_time_days, supplier_moq,
       target_days, safety_days, max_stock_days, promo_planned_qty, coverage_days,
       raw_replenishment_qty, recommended_qty, priority
FROM decided_cases
