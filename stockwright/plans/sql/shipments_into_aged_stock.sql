-- uses: sku_snapshots
SELECT * FROM (
    SELECT id, sku_no, shipping_date, shipping_qty, snapshot_date, inventory_qty, aged_365_qty
    FROM shipping_order_info JOIN sku_snapshots USING (sku_no)
    WHERE snapshot_date <= shipping_date AND shipping_status IS DISTINCT FROM 'CANCELLED'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
)
WHERE aged_365_qty > 0
