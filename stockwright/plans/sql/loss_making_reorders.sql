-- uses: sku_replenishment
SELECT sku_no, recommended_qty, net_sales_amount, marketplace_profit, purchase_cost,
       ['advertising_fee', 'commission_fee', 'fulfillment_fee', 'other_fee', 'warehouse_fee']
           [list_position(fees, list_max(fees))] AS largest_fee,
       list_max(fees)::DECIMAL(28,2) AS largest_fee_amount
FROM (
    SELECT sku_no,
           ifnull(sum(net_sales_amount), 0)::DECIMAL(28,2) AS net_sales_amount,
           ifnull(sum(marketplace_profit), 0)::DECIMAL(28,2) AS marketplace_profit,
           ifnull(sum(purchase_cost_price), 0)::DECIMAL(28,2) AS purchase_cost,
           [ifnull(sum(advertising_fee), 0), ifnull(sum(commission_fee), 0), ifnull(sum(fulfillment_fee), 0),
            ifnull(sum(other_fee), 0), ifnull(sum(warehouse_fee), 0)] AS fees
    FROM profit_info SEMI JOIN window_lines USING (platform_order_no, sku_no)
    GROUP BY sku_no
)
JOIN sku_replenishment USING (sku_no)
WHERE recommended_qty > 0 AND marketplace_profit < 0
