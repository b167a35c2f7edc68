-- uses: lookback_demand_cases as demand_cases, decided_cases
SELECT sku_no, lookback_days, sales_qty, recommended_qty, priority,
       count(DISTINCT priority) OVER (PARTITION BY sku_no) = 1 AS stable
FROM decided_cases
