-- uses: monthly_sales_forecast, sku_grades
SELECT ifnull(grade, 'UNGRADED') AS grade, sales_group, month, count(*) AS sku_count, sum(forecast_qty) AS forecast_qty
FROM monthly_sales_forecast LEFT JOIN sku_grades USING (sku_no)
GROUP BY ALL
