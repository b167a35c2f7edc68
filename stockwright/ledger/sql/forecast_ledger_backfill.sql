-- uses: decided_uploads, upload_forecasts
SELECT batch_id, upload_id, ingested_at, count(*) OVER (PARTITION BY batch_id) AS versions,
       detail_rows AS stored_rows, forecast_qty
FROM decided_uploads JOIN upload_forecasts USING (upload_id)
WHERE fault IS NULL
QUALIFY turn = max(turn) OVER (PARTITION BY batch_id)
