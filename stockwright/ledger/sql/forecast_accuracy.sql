-- uses: settings, grouped_lines, forecast_ledger_history
WITH items AS (
    SELECT batch_id, sales_group, sku_no, month, try_strptime(month, '%Y-%m') AS first_day,
           date_diff('month', ingested_at, first_day)::INT AS months_ahead, sum(forecast_qty) AS forecast
    FROM forecast_ledger_history
    WHERE sales_group IS NOT NULL AND sku_no IS NOT NULL AND forecast_qty IS NOT NULL
      AND regexp_full_match(month, '\d{4}-\d{2}')
    GROUP BY batch_id, ingested_at, sales_group, sku_no, month
)
SELECT batch_id, months_ahead, count(*) AS item_count, sum(forecast) AS forecast_qty,
       sum(ifnull(actual, 0))::BIGINT AS actual_qty, sum(abs(forecast - ifnull(actual, 0))) AS abs_error,
       if(actual_qty > 0, abs_error / actual_qty, NULL) AS wape
FROM items
LEFT JOIN (
    SELECT sales_group, sku_no, strftime(sales_date, '%Y-%m') AS month, sum(sales_qty) AS actual FROM grouped_lines GROUP BY ALL
) USING (sales_group, sku_no, month)
WHERE months_ahead > 0 AND first_day < (SELECT date_trunc('month', as_of) FROM settings)
GROUP BY batch_id, months_ahead
