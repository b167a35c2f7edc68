-- uses: decided_cases, current_skus
WITH production AS (
    SELECT supplier_name, list(late ORDER BY late)[(9 * count(*) + 9) // 10] AS late_made
    FROM (SELECT *, actual_delivery_date - expected_delivery_date AS late FROM purchase_order_info)
    WHERE late IS NOT NULL GROUP BY supplier_name
),
shipping AS (
    SELECT supplier_name, list(delay_days ORDER BY delay_days)[(9 * count(*) + 9) // 10] AS late_shipped
    FROM shipping_order_info JOIN current_skus USING (sku_no)
    WHERE delay_days IS NOT NULL GROUP BY supplier_name
),
delayed AS (
    SELECT *, greatest(0, late_made) AS production_delay_days, greatest(0, late_shipped) AS shipping_delay_days,
           lead_time_days + production_delay_days + shipping_delay_days AS wait,
           greatest(0, ceil(sales_qty * (wait + target_days + safety_days) / 60)
                       + promo_planned_qty - stock_position_qty) AS need
    FROM (
        SELECT plan.*, ifnull(master.supplier_name, terms.supplier_name) AS supplier_name
        FROM decided_cases plan
        LEFT JOIN current_skus master USING (sku_no) LEFT JOIN sku_purchase_terms terms USING (sku_no)
    )
    LEFT JOIN production USING (supplier_name) LEFT JOIN shipping USING (supplier_name)
    WHERE sales_qty > 0
)
SELECT sku_no, supplier_name, production_delay_days, shipping_delay_days, wait AS lead_time_days,
       recommended_qty AS standard_qty, priority AS standard_priority,
       ceil(need / greatest(supplier_moq, 1))::BIGINT * greatest(supplier_moq, 1) AS recommended_qty,
       CASE WHEN saleable_qty <= 0 THEN 'stockout'
            WHEN coverage_days < wait THEN 'critical_before_lead_time'
            WHEN coverage_days < wait + safety_days THEN 'below_safety'
            WHEN coverage_days > max_stock_days AND aged_365_qty > 0 THEN 'overstock_aging'
            WHEN need > 0 THEN 'replenish'
            ELSE 'healthy' END AS priority
FROM delayed
