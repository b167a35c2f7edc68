-- uses: settings
SELECT sku_no,
       ifnull(sum(plan_discount_count), 0)::BIGINT AS promo_planned_qty,
       ifnull(sum(plan_discount_amount), 0)::DECIMAL(28,2) AS promo_discount_amount,
       ifnull(sum(estimated_increment), 0)::BIGINT AS promo_estimated_increment,
       min(promotion_start_date) AS next_promotion_start_date,
       max(promotion_end_date) AS next_promotion_end_date
FROM sku_promotion_info
JOIN settings ON promotion_start_date <= as_of + horizon AND promotion_end_date >= as_of
WHERE sku_no IS NOT NULL
GROUP BY sku_no
