-- uses: sku_snapshots
SELECT sku_no, snapshot_date AS aging_snapshot_date, aged_90_qty, aged_120_qty, aged_365_qty
FROM sku_snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY sku_no)
