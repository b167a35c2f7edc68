WITH lines AS (SELECT *, max(shipping_date) OVER () - 179 AS cut FROM shipping_order_info)
SELECT id, delay_days,
       (SELECT ifnull(avg(delay_days), 0) FROM lines WHERE shipping_date < cut AND warehouse_date < cut)
           AS baseline_days
FROM lines
WHERE shipping_date >= cut
