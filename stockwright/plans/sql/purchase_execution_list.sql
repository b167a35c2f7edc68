-- uses: sourced_orders, planning_cycle
SELECT supplier_name, currency, count(*) AS sku_count, count(*) FILTER (urgency <= 2) AS urgent_skus,
       sum(recommended_qty)::BIGINT AS order_qty,
       ifnull(sum(order_cost) FILTER (purchase_price > 0), 0) AS order_cost,
       count(*) - count(*) FILTER (purchase_price > 0) AS unpriced_skus,
       max(as_of_date) + max(lead_time_days)::INT AS ready_date
FROM sourced_orders
WHERE sku_no IN (SELECT sku_no FROM planning_cycle WHERE action = 'order_now')
GROUP BY supplier_name, currency
