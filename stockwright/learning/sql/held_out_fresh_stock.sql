-- uses: warehouse_snapshots
WITH dated AS (SELECT *, max(snapshot_date) OVER () - snapshot_date AS age FROM warehouse_snapshots)
SELECT sku_no, physical_warehouse_name, later.aged_120_qty > 0 AS became_aged
FROM (FROM dated WHERE age = 56 AND inventory_qty > 0 AND aged_120_qty = 0)
LEFT JOIN (FROM dated WHERE age = 0) later USING (sku_no, physical_warehouse_name)
