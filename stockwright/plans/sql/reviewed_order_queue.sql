-- uses: planning_cycle, priority_adjustment_signals, sku_window_profit, sku_grades
WITH established AS (
    SELECT sku_no FROM sales_info, settings WHERE sales_qty > 0 AND sales_date <= as_of - 180
    UNION
    SELECT sku_no FROM inventory_aging_snapshot_info, settings WHERE inventory_qty > 0 AND snapshot_date <= as_of - 180
),
reviewed AS (
    SELECT sku_no, planning_cycle.priority, recommended_qty, ifnull(grade = 'A', false) AS strategic,
           sku_grades.sku_no IS NOT NULL AND established.sku_no IS NULL AS launch, score,
           list_position(['stockout', 'critical_before_lead_time', 'below_safety', 'replenish'], planning_cycle.priority)
               + CASE WHEN strategic OR launch OR score > 0 THEN -1 WHEN score < 0 THEN 1 ELSE 0 END AS urgency,
           ifnull(marketplace_profit, 0) AS profit
    FROM planning_cycle
    JOIN priority_adjustment_signals USING (sku_no)
    LEFT JOIN sku_window_profit USING (sku_no)
    LEFT JOIN sku_grades USING (sku_no)
    LEFT JOIN established USING (sku_no)
    WHERE action = 'order_now'
)
SELECT * EXCLUDE (profit),
       row_number() OVER (ORDER BY urgency, (strategic OR launch) DESC, score DESC, profit DESC, sku_no) AS queue_rank
FROM reviewed
