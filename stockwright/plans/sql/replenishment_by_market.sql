-- uses: market_demand_cases as demand_cases, decided_cases
SELECT marketplace, country, sku_no, sales_qty, coverage_days, raw_replenishment_qty, recommended_qty, priority
FROM decided_cases
