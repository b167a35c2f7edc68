-- uses: sku_sales_velocity, sku_stock_position, open_shipments, shipment_eta_validation
WITH arrivals AS (
    SELECT sku_no, eta AS due, shipping_qty AS qty FROM open_shipments JOIN shipment_eta_validation USING (id)
    UNION ALL SELECT sku_no, expected_delivery_date, purchase_qty FROM purchase_order_info WHERE po_status = 'OPEN'
),
days AS (
    SELECT sku_no, sales_qty, as_of, ifnull(saleable_qty, 0) AS on_shelf, unnest(range(1, 90))::INT AS k
    FROM sku_sales_velocity LEFT JOIN sku_stock_position USING (sku_no), settings
    WHERE sales_qty > 0
),
projected AS (
    SELECT days.sku_no, as_of + k AS each_day, on_shelf + ifnull(sum(qty), 0) - sales_qty * k / 60 AS stock
    FROM days LEFT JOIN arrivals ON arrivals.sku_no = days.sku_no AND due <= as_of + k
    GROUP BY days.sku_no, as_of, k, on_shelf, sales_qty
)
SELECT sku_no, min(each_day) FILTER (stock < 0) AS stockout_date, (count(*) FILTER (stock < 0))::INT AS short_days,
       greatest(0, ceil(-min(stock)))::BIGINT AS worst_shortage_qty
FROM projected
GROUP BY sku_no
