-- uses: forecast_upload_check
WITH queue AS (
    SELECT checked.*, source_file, replace_batch, row_number() OVER (ORDER BY submitted_at, upload_id) AS turn
    FROM forecast_upload_check checked JOIN forecast_uploads USING (upload_id)
)
SELECT *, status IN ('loaded', 'replaced') AS accepted
FROM (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN NOT EXISTS (FROM queue WHERE batch_id = this.batch_id AND turn < this.turn AND fault IS NULL)
                    THEN 'loaded'
                WHEN replace_batch THEN 'replaced'
                ELSE 'duplicate' END AS status
    FROM queue this
)
