SELECT * FROM shipping_order_info WHERE warehouse_date IS NULL AND shipping_status IS DISTINCT FROM 'CANCELLED'
