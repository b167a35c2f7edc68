-- uses: group_stock_split, sku_purchase_terms, planning_months
SELECT sales_group, sku_no, month, forecast_qty,
       ordered - lag(ordered, 1, 0) OVER (PARTITION BY sales_group, sku_no ORDER BY month) AS order_qty,
       ordered AS cumulative_order_qty,
       if(order_qty = 0, NULL, month - ifnull(production_cycle, 30)::INT) AS order_by_date
FROM (
    SELECT sales_group, sku_no, month, production_cycle, sales_qty * day(last_day(month)) / 60 AS forecast_qty,
           last_day(month) - as_of + ifnull(safe_stock_days, 14) AS days_to_cover,
           greatest(0, ceil(sales_qty * days_to_cover / 60) - allocated_qty) AS need,
           if(supplier_moq > 0, ceil(need / supplier_moq) * supplier_moq, need)::BIGINT AS ordered
    FROM group_stock_split
    LEFT JOIN sku_stock_position USING (sku_no)
    LEFT JOIN sku_purchase_terms USING (sku_no), planning_months, settings
)
