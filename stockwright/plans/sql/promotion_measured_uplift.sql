-- uses: settings, valid_promotions
WITH sold AS (SELECT sku_no, sales_date, sum(sales_qty) AS qty FROM sales_info GROUP BY ALL),
baselines AS (
    SELECT id, count(*) AS normal_days, sum(qty) AS normal_qty
    FROM (SELECT id, sku_no, first_day - unnest(range(1, 61))::INT AS sales_date FROM valid_promotions) earlier
    LEFT JOIN sold USING (sku_no, sales_date)
    WHERE NOT EXISTS (
        FROM valid_promotions other
        WHERE other.sku_no = earlier.sku_no AND earlier.sales_date BETWEEN first_day AND final_day)
    GROUP BY id
)
SELECT id, plan.sku_no, plan_discount_count, ifnull(sum(qty), 0)::BIGINT AS promo_qty,
       ifnull(normal_days, 0)::INT AS baseline_days, ifnull(normal_qty, 0)::BIGINT AS baseline_qty,
       baseline_qty * (final_day - first_day + 1) / normal_days AS expected_qty,
       if(expected_qty > 0, promo_qty / expected_qty, NULL) AS lift
FROM valid_promotions plan
LEFT JOIN baselines USING (id)
LEFT JOIN sold ON sold.sku_no = plan.sku_no AND sales_date BETWEEN first_day AND final_day
WHERE final_day <= (SELECT as_of FROM settings)
GROUP BY id, plan.sku_no, plan_discount_count, first_day, final_day, normal_days, normal_qty
