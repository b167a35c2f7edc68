-- uses: valid_promotions, planning_months
SELECT sku_no, month, count(DISTINCT id) AS promotion_count,
       sum(ifnull(plan_discount_count, 0) / (final_day - first_day + 1)) AS planned_qty,
       count(DISTINCT each_day)::INT AS promotion_days
FROM valid_promotions
JOIN (SELECT month, month + unnest(range(day(last_day(month))))::INT AS each_day FROM planning_months)
    ON each_day BETWEEN first_day AND final_day
GROUP BY sku_no, month
