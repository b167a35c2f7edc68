-- uses: warehouse_snapshots
SELECT * FROM warehouse_snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY sku_no, physical_warehouse_name)
