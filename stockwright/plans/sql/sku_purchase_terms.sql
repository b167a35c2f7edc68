SELECT sku_no,
       max(supplier_name) AS supplier_name,
       max(supplier_moq) FILTER (supplier_moq <> 0) AS supplier_moq,
       max(production_cycle) FILTER (production_cycle <> 0) AS production_cycle,
       max(expected_delivery_date) AS latest_expected_delivery_date,
       ifnull(sum(purchase_qty), 0)::BIGINT AS historical_purchase_qty,
       ifnull(sum(purchase_amount), 0)::DECIMAL(28,2) AS historical_purchase_amount
FROM purchase_order_info
WHERE sku_no IS NOT NULL
GROUP BY sku_no
