SELECT * FROM sku_info WHERE sku_no IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY sku_no)
