-- uses: stored_uploads
SELECT * FROM stored_uploads ORDER BY ingested_at DESC, batch_id DESC LIMIT 1
