-- uses: settings, open_shipments, shipment_eta_validation
SELECT sku_no,
       ifnull(sum(shipping_qty) FILTER (is_open), 0)::BIGINT AS open_qty,
       ifnull(sum(shipping_qty) FILTER (is_open AND eta < as_of), 0)::BIGINT AS overdue_qty,
       ifnull(sum(shipping_qty) FILTER (is_open AND customs_clearance_status = 'HELD'), 0)::BIGINT AS held_qty,
       min(eta) FILTER (is_open AND eta >= as_of) AS next_eta,
       count(*) - count(eta) AS no_eta_rows,
       avg(delay_days) AS avg_delay_days, max(delay_days) AS max_delay_days
FROM (SELECT *, id IN (SELECT id FROM open_shipments) AS is_open FROM shipping_order_info)
JOIN shipment_eta_validation USING (id), settings
WHERE sku_no IS NOT NULL
GROUP BY sku_no
