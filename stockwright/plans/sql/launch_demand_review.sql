-- uses: launch_demand_cases as demand_cases, decided_cases
SELECT sku_no, plain.launch_date, plain.days_on_sale, plain.sales_qty,
       plain.recommended_qty AS standard_qty, plain.priority AS standard_priority,
       adjusted.recommended_qty, adjusted.priority
FROM decided_cases plain JOIN decided_cases adjusted USING (sku_no)
WHERE adjusted.is_adjusted AND NOT plain.is_adjusted
