-- uses: grouped_lines
WITH planning_dates AS (
    SELECT max(sales_date) AS as_of FROM sales_info GROUP BY date_trunc('month', sales_date)
),
demand AS (
    SELECT as_of, sum(sales_qty) AS qty
    FROM planning_dates JOIN grouped_lines ON sales_date BETWEEN as_of - 59 AND as_of
    WHERE sku_no IS NOT NULL
    GROUP BY as_of, sales_group, sku_no
    HAVING qty > 0
),
batches AS (
    SELECT (as_of + 1)::TIMESTAMP AS ingested_at, count(*) AS row_count,
           sum(qty * day(last_day(date_trunc('month', as_of) + to_months(step::INT))) / 60) AS forecast_qty,
           row_number() OVER (ORDER BY as_of DESC) AS age
    FROM demand, range(1, 7) ahead(step)
    GROUP BY as_of
)
SELECT '销售预测_' || strftime(ingested_at, '%Y%m%d_%H%M%S') AS batch_id, ingested_at, row_count,
       row_count AS stored_rows, forecast_qty,
       if(age = 2, row_count, 0) AS view_rows_before, if(age = 1, row_count, 0) AS view_rows_after
FROM batches
