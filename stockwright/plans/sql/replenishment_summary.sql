-- uses: ranked_report
SELECT max(as_of_date) AS as_of_date,
       count(*) AS rows_returned,
       count(*) FILTER (recommended_qty > 0) AS action_rows,
       ifnull(sum(recommended_qty), 0)::BIGINT AS total_recommended_qty,
       ifnull(sum(sales_qty), 0)::BIGINT AS total_sales_qty,
       format('{:,}', total_recommended_qty) AS total_recommended_text,
       format('{:,}', total_sales_qty) AS total_sales_text
FROM ranked_report
