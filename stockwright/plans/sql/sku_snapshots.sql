SELECT sku_no, snapshot_date,
       ifnull(sum(inventory_qty), 0)::BIGINT AS inventory_qty,
       ifnull(sum(up_90_qty), 0)::BIGINT AS aged_90_qty,
       ifnull(sum(up_120_qty), 0)::BIGINT AS aged_120_qty,
       ifnull(sum(up_365_qty), 0)::BIGINT AS aged_365_qty
FROM inventory_aging_snapshot_info
WHERE sku_no IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL
