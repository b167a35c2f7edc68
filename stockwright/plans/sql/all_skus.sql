SELECT DISTINCT sku_no
FROM (FROM sku_info UNION ALL BY NAME FROM sku_inventory_info UNION ALL BY NAME FROM sales_info)
WHERE sku_no IS NOT NULL
