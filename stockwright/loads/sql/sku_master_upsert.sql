SELECT sku_no, id, sku_name, spu_no, brand_name, supplier_name, category_name, purchase_price, currency,
       count(*) OVER (PARTITION BY sku_no) AS versions
FROM sku_info
WHERE sku_no IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY sku_no) AND ifnull(delete_flag, 0) = 0
