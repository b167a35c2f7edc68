-- uses: stored_uploads
SELECT batch_id, ingested_at, forecast_type, source_file, '预测明细' AS source_sheet, detail_rows AS row_count,
       'Written by the forecast ledger''s loader' AS remark
FROM stored_uploads
