-- uses: last_twelve_months
SELECT sku_no, sum(qty)::BIGINT AS year_qty, first(month ORDER BY qty DESC, month) AS peak_month
FROM last_twelve_months
GROUP BY sku_no
HAVING year_qty >= 60
