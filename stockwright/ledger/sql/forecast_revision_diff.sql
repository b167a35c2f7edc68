-- uses: forecast_ledger_history, newest_upload
WITH items AS (
    SELECT batch_id, sales_group, sku_no, month, ifnull(sum(forecast_qty), 0) AS qty
    FROM forecast_ledger_history
    WHERE sales_group IS NOT NULL AND sku_no IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
),
previous AS (
    SELECT batch_id FROM stored_uploads SEMI JOIN newest_upload USING (forecast_type)
    ORDER BY ingested_at DESC, batch_id DESC LIMIT 1 OFFSET 1
)
SELECT sales_group, sku_no, month, older.qty AS old_qty, newer.qty AS new_qty,
       CASE WHEN old_qty IS NULL THEN 'added'
            WHEN new_qty IS NULL THEN 'dropped'
            WHEN abs(new_qty - old_qty) <= 0.000001 THEN 'same'
            WHEN new_qty > old_qty THEN 'raised'
            ELSE 'lowered' END AS change
FROM (FROM items SEMI JOIN previous USING (batch_id)) older
FULL JOIN (FROM items SEMI JOIN newest_upload USING (batch_id)) newer USING (sales_group, sku_no, month)
