-- uses: sku_stock_position, sku_sales_velocity
SELECT sku_no, saleable_qty, in_transit_qty + po_qty AS inbound_qty, ifnull(sales_qty, 0) AS sales_qty,
       if(sales_qty > 0, saleable_qty * 60 / sales_qty, NULL) AS saleable_cover_days,
       if(sales_qty > 0, (saleable_qty + inbound_qty) * 60 / sales_qty, NULL) AS total_cover_days
FROM sku_stock_position LEFT JOIN sku_sales_velocity USING (sku_no)
WHERE inbound_qty > 0 AND inbound_qty > saleable_qty
