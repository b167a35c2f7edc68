-- uses: sku_snapshots
SELECT this.*, before.snapshot_date AS previous_date,
       this.aged_90_qty - before.aged_90_qty AS aged_90_change,
       this.aged_120_qty - before.aged_120_qty AS aged_120_change,
       this.aged_365_qty - before.aged_365_qty AS aged_365_change,
       if(this.inventory_qty > 0, this.aged_90_qty / this.inventory_qty, NULL) AS aged_90_share
FROM sku_snapshots this
ASOF LEFT JOIN sku_snapshots before ON this.sku_no = before.sku_no AND this.snapshot_date > before.snapshot_date
