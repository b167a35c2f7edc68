-- uses: monthly_replenishment_plan, forecast_ledger_batches
SELECT sales_group, sku_no, strftime(month, '%Y-%m') AS month, batch_id, ingested_at, forecast_qty,
       order_qty::DOUBLE AS order_qty, (SELECT count(*) + 1 FROM forecast_ledger_batches) AS total_batches
FROM monthly_replenishment_plan, (
    SELECT date_trunc('second', max(submitted_at)) + INTERVAL 1 HOUR AS ingested_at,
           '销售预测_' || strftime(ingested_at, '%Y%m%d_%H%M%S') AS batch_id
    FROM forecast_uploads
)
WHERE batch_id NOT IN (SELECT batch_id FROM forecast_ledger_batches)
