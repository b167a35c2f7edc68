-- uses: grouped_lines
WITH dated AS (SELECT *, date_trunc('week', sales_date)::DATE AS week_start FROM grouped_lines WHERE sales_date IS NOT NULL),
weeks AS (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM dated),
grid AS (
    SELECT sales_group, week_start, ifnull(sum(sales_qty), 0)::BIGINT AS sales_qty,
           count(DISTINCT platform_order_no) AS order_count, count(DISTINCT sku_no) AS active_skus
    FROM (FROM (SELECT DISTINCT sales_group FROM dated), weeks) LEFT JOIN dated USING (sales_group, week_start)
    GROUP BY sales_group, week_start
)
SELECT this.*, week_ago.sales_qty AS previous_week_qty, year_ago.sales_qty AS previous_year_qty
FROM grid this
LEFT JOIN grid week_ago ON week_ago.sales_group = this.sales_group AND week_ago.week_start = this.week_start - 7
LEFT JOIN grid year_ago ON year_ago.sales_group = this.sales_group AND year_ago.week_start = this.week_start - 364
