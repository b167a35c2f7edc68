-- uses: decided_uploads
SELECT upload_id, batch_id, status, if(accepted, detail_rows, 0) AS inserted_rows,
       ifnull(sum(held_rows), 0)::BIGINT AS total_detail_rows, count(held_rows) AS total_batches
FROM decided_uploads
LEFT JOIN (
    SELECT this.turn, arg_max(earlier.detail_rows, earlier.turn) AS held_rows
    FROM decided_uploads this JOIN decided_uploads earlier ON earlier.accepted AND earlier.turn <= this.turn
    GROUP BY this.turn, earlier.batch_id
) USING (turn)
GROUP BY ALL
