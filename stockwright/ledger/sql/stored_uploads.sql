-- uses: decided_uploads
SELECT * FROM decided_uploads WHERE accepted QUALIFY turn = max(turn) OVER (PARTITION BY batch_id)
