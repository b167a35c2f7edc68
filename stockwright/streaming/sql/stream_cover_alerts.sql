-- uses: sku_replenishment
SELECT sku_no, as_of_date, priority AS alert, sales_qty, stock_position_qty, lead_time_days, coverage_days
FROM sku_replenishment
WHERE priority IN ('stockout', 'critical_before_lead_time')
