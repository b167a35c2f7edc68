SELECT sku_no, max(production_capacity) AS production_capacity
FROM purchase_order_info
WHERE production_capacity > 0
GROUP BY sku_no
