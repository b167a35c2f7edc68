SELECT DISTINCT code,
       translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
FROM (
    SELECT sku_no AS code FROM sku_info
    UNION ALL SELECT sku_no FROM sales_info
    UNION ALL SELECT sku_no FROM sku_inventory_info
    UNION ALL SELECT marketplace_sku_no FROM marketplace_sku_info
)
