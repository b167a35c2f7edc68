-- uses: newest_upload
SELECT batch_id, upload_id, ingested_at, detail_rows AS stored_rows,
       batch_id = (SELECT batch_id FROM newest_upload) AS is_latest
FROM stored_uploads
