-- uses: warehouse_snapshots
SELECT stock.*, snapshot_date, aging.inventory_qty AS snapshot_qty, aged_90_qty, aged_120_qty, aged_365_qty
FROM (
    SELECT sku_no, physical_warehouse_name, ifnull(sum(inventory_qty), 0)::BIGINT AS inventory_qty,
           ifnull(sum(saleable_qty), 0)::BIGINT AS saleable_qty
    FROM sku_inventory_info
    WHERE sku_no IS NOT NULL AND physical_warehouse_name IS NOT NULL
    GROUP BY ALL
) stock
LEFT JOIN warehouse_snapshots aging USING (sku_no, physical_warehouse_name)
QUALIFY row_number() OVER (PARTITION BY sku_no, physical_warehouse_name ORDER BY snapshot_date DESC) = 1
