WITH links (left_table, right_table, kind) AS (VALUES
    ('sales_info', 'sku_info', 'sku'), ('sku_inventory_info', 'sku_info', 'sku'),
    ('purchase_order_info', 'sku_info', 'sku'), ('shipping_order_info', 'sku_info', 'sku'),
    ('sku_promotion_info', 'sku_info', 'sku'), ('sales_info', 'store_info', 'store'),
    ('profit_info', 'sales_info', 'line'), ('sales_info', 'profit_info', 'line'),
    ('inventory_aging_snapshot_info', 'sku_inventory_info', 'site')
),
keyed (origin, kind, id, one, two) AS (
    SELECT 'sales_info', 'sku', id, sku_no, '' FROM sales_info
    UNION ALL SELECT 'sku_info', 'sku', id, sku_no, '' FROM sku_info
    UNION ALL SELECT 'sku_inventory_info', 'sku', id, sku_no, '' FROM sku_inventory_info
    UNION ALL SELECT 'purchase_order_info', 'sku', id, sku_no, '' FROM purchase_order_info
    UNION ALL SELECT 'shipping_order_info', 'sku', id, sku_no, '' FROM shipping_order_info
    UNION ALL SELECT 'sku_promotion_info', 'sku', id, sku_no, '' FROM sku_promotion_info
    UNION ALL SELECT 'sales_info', 'store', id, store_name, '' FROM sales_info
    UNION ALL SELECT 'store_info', 'store', id, store_name, '' FROM store_info
    UNION ALL SELECT 'sales_info', 'line', id, platform_order_no, sku_no FROM sales_info
    UNION ALL SELECT 'profit_info', 'line', id, platform_order_no, sku_no FROM profit_info
    UNION ALL SELECT 'sku_inventory_info', 'site', id, sku_no, physical_warehouse_name FROM sku_inventory_info
    UNION ALL SELECT 'inventory_aging_snapshot_info', 'site', id, sku_no, physical_warehouse_name
        FROM inventory_aging_snapshot_info
),
matches AS (
    SELECT links.*, near.id, near.one || near.two IS NOT NULL AS complete, count(far.id) AS partners
    FROM links
    LEFT JOIN keyed near ON near.origin = left_table AND near.kind = links.kind
    LEFT JOIN keyed far
        ON far.origin = right_table AND far.kind = links.kind AND far.one = near.one AND far.two = near.two
    GROUP BY ALL
),
repeated AS (SELECT origin, kind FROM keyed WHERE one || two IS NOT NULL GROUP BY origin, kind, one, two HAVING count(*) > 1)
SELECT left_table, right_table, count(id) AS left_rows,
       count(id) FILTER (NOT complete) AS null_key_rows,
       count(id) FILTER (complete AND partners = 0) AS orphan_rows,
       (SELECT count(*) FROM repeated WHERE origin = right_table AND repeated.kind = matches.kind)
           AS repeated_right_keys,
       sum(partners)::BIGINT AS matched_pairs,
       avg(partners) FILTER (partners > 0) AS fan_out
FROM matches
GROUP BY left_table, right_table, kind
