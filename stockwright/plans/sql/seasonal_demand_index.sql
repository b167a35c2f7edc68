-- uses: settings, current_skus
WITH months AS (
    SELECT (date_trunc('month', as_of) - to_months(unnest(range(1, 25))::INT))::DATE AS first_day FROM settings
),
sold AS (
    SELECT ifnull(category_name, 'UNKNOWN') AS category_name, first_day, sum(sales_qty) AS qty
    FROM sales_info LEFT JOIN current_skus USING (sku_no) JOIN months ON first_day = date_trunc('month', sales_date)
    WHERE sku_no IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT category_name, month(months.first_day)::INT AS month_of_year,
           ifnull(sum((SELECT qty FROM sold WHERE sold.category_name = listed.category_name
                                              AND sold.first_day = months.first_day)), 0)::BIGINT AS sales_qty,
           sum(day(last_day(months.first_day)))::INT AS days
    FROM (SELECT DISTINCT category_name FROM sold) listed, months
    GROUP BY 1, 2
)
SELECT *, if(sum(sales_qty) OVER whole > 0, (sales_qty / days) / (sum(sales_qty) OVER whole / sum(days) OVER whole), NULL)
              AS season_index
FROM grid
WINDOW whole AS (PARTITION BY category_name)
