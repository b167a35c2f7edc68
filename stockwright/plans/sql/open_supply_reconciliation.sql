-- uses: sku_stock_position, open_shipments
SELECT sku_no,
       ifnull(po_qty, 0) AS booked_po_qty, ifnull(ordered, 0)::BIGINT AS open_po_qty,
       booked_po_qty - open_po_qty AS po_gap,
       ifnull(in_transit_qty, 0) AS booked_transit_qty, ifnull(shipped, 0)::BIGINT AS open_transit_qty,
       booked_transit_qty - open_transit_qty AS transit_gap,
       if(po_gap = 0, if(transit_gap = 0, 'agreed', 'transit_differs'),
                      if(transit_gap = 0, 'po_differs', 'both_differ')) AS status
FROM sku_stock_position
FULL JOIN (SELECT sku_no, sum(purchase_qty) AS ordered FROM purchase_order_info WHERE po_status = 'OPEN' GROUP BY sku_no)
    USING (sku_no)
FULL JOIN (SELECT sku_no, sum(shipping_qty) AS shipped FROM open_shipments GROUP BY sku_no) USING (sku_no)
WHERE sku_no IS NOT NULL AND [booked_po_qty, open_po_qty, booked_transit_qty, open_transit_qty] <> [0, 0, 0, 0]
