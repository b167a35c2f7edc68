-- uses: sku_replenishment, sku_window_profit, current_skus, urgencies
SELECT plan.*, urgency, ifnull(marketplace_profit, 0) AS profit, purchase_price, currency,
       ifnull(master.supplier_name, terms.supplier_name) AS supplier_name,
       recommended_qty * purchase_price::DECIMAL(38,2) AS order_cost
FROM sku_replenishment plan
JOIN urgencies USING (priority)
LEFT JOIN sku_window_profit USING (sku_no)
LEFT JOIN current_skus master USING (sku_no)
LEFT JOIN sku_purchase_terms terms USING (sku_no)
WHERE recommended_qty > 0
