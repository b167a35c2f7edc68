SELECT sku_no,
       ifnull(sum(inventory_qty), 0)::BIGINT AS inventory_qty,
       ifnull(sum(saleable_qty), 0)::BIGINT AS saleable_qty,
       ifnull(sum(unsellable_qty), 0)::BIGINT AS unsellable_qty,
       ifnull(sum(in_transit_qty), 0)::BIGINT AS in_transit_qty,
       ifnull(sum(po_qty), 0)::BIGINT AS po_qty,
       ifnull(sum(inventory_amount), 0)::DECIMAL(28,2) AS inventory_amount,
       sum(list_sum([0, saleable_qty, in_transit_qty, po_qty]))::BIGINT AS stock_position_qty,
       max(target_stock_days) FILTER (target_stock_days <> 0) AS target_stock_days,
       max(safe_stock_days) FILTER (safe_stock_days <> 0) AS safe_stock_days,
       max(max_stock_days) FILTER (max_stock_days <> 0) AS max_stock_days,
       count(DISTINCT physical_warehouse_name) AS warehouse_count,
       string_agg(DISTINCT physical_warehouse_name, '; ' ORDER BY physical_warehouse_name) AS warehouses
FROM sku_inventory_info
WHERE sku_no IS NOT NULL
GROUP BY sku_no
