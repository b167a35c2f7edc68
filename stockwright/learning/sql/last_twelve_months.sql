SELECT sku_no, date_trunc('month', sales_date)::DATE AS month, greatest(0, sum(sales_qty))::BIGINT AS qty
FROM sales_info
WHERE sku_no IS NOT NULL
  AND date_diff('month', sales_date, (SELECT max(sales_date) FROM sales_info)) BETWEEN 1 AND 12
GROUP BY ALL
