-- uses: settings
WITH RECURSIVE weekly AS (
    SELECT sku_no, (as_of - sales_date) // 7 AS age, ifnull(sum(sales_qty), 0)::DOUBLE AS y
    FROM sales_info, settings
    WHERE sku_no IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
),
walked (sku_no, age, weeks, level, trend) AS (
    SELECT sku_no, max(age), 1, arg_max(y, age), 0::DOUBLE FROM weekly GROUP BY sku_no
    UNION ALL
    SELECT walked.sku_no, walked.age - 1, weeks + 1, 0.2 * ifnull(y, 0) + 0.8 * (level + 0.9 * trend) AS next_level,
           0.1 * (next_level - level) + 0.81 * trend
    FROM walked LEFT JOIN weekly ON weekly.sku_no = walked.sku_no AND weekly.age = walked.age - 1
    WHERE walked.age > 0
)
SELECT sku_no, weeks, level, trend,
       list_sum([greatest(0, level + trend * 9 * (1 - 0.9 ** h)) FOR h IN range(1, 14)]) AS forecast_qty
FROM walked
WHERE age = 0
