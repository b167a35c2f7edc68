-- uses: stored_uploads, upload_forecasts
SELECT batch_id, ingested_at, detail_rows AS row_count, detail_rows AS stored_rows, forecast_qty,
       ifnull(seen_rows, 0) AS rows_at_stop
FROM stored_uploads
JOIN upload_forecasts USING (upload_id)
LEFT JOIN (
    SELECT batch_id, arg_max(detail_rows, turn) AS seen_rows
    FROM decided_uploads
    WHERE accepted AND turn < (SELECT max(turn) FROM stored_uploads)
    GROUP BY batch_id
) USING (batch_id)
