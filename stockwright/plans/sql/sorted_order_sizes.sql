SELECT marketplace, currency, list(sales_amount ORDER BY sales_amount) AS amounts
FROM sales_info
WHERE sales_qty > 0 AND sales_amount IS NOT NULL
GROUP BY ALL
