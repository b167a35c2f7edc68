WITH lines AS (
    SELECT *, (date_trunc('month', max(sales_date) OVER ()) - INTERVAL 3 MONTH)::DATE AS cut FROM sales_info
)
SELECT sku_no, month,
       ifnull(sum(sales_qty) FILTER (date_trunc('month', sales_date) = month), 0)::BIGINT AS actual_qty,
       greatest(0, sum(sales_qty) FILTER (cut - sales_date BETWEEN 1 AND 60)) * day(last_day(month)) / 60
           AS baseline_qty
FROM (SELECT *, (cut + to_months(unnest([0, 1, 2])))::DATE AS month FROM lines WHERE sku_no IS NOT NULL)
GROUP BY sku_no, month
HAVING bool_or(cut - sales_date BETWEEN 1 AND 365)
