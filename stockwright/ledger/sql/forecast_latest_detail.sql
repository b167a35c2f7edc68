-- uses: forecast_ledger_history, newest_upload
SELECT * FROM forecast_ledger_history SEMI JOIN newest_upload USING (batch_id)
