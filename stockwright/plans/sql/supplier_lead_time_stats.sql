SELECT supplier_name, count(*) AS po_lines, count(DISTINCT sku_no) AS sku_count,
       avg(production_cycle) FILTER (production_cycle <> 0) AS avg_cycle_days,
       count(late) AS delivered_lines, avg(late) AS avg_late_days, max(late)::INT AS max_late_days,
       stddev_pop(late) AS stddev_late_days, avg((late > 0)::INT) AS late_share
FROM (SELECT *, actual_delivery_date - expected_delivery_date AS late FROM purchase_order_info)
WHERE supplier_name IS NOT NULL
GROUP BY supplier_name
