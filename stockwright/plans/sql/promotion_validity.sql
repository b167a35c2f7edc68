-- uses: settings, valid_promotions
SELECT id, sku_no,
       CASE WHEN id NOT IN (SELECT id FROM valid_promotions) THEN 'invalid'
            WHEN promotion_end_date < as_of THEN 'expired'
            WHEN promotion_start_date <= as_of THEN 'active'
            WHEN promotion_start_date <= as_of + horizon THEN 'upcoming'
            ELSE 'beyond_horizon' END AS status,
       EXISTS (FROM sku_info WHERE sku_info.sku_no = plan.sku_no) AS sku_known,
       (SELECT count(*) FROM valid_promotions own JOIN valid_promotions other USING (sku_no)
        WHERE own.id = plan.id AND other.id <> own.id
          AND other.first_day <= own.final_day AND other.final_day >= own.first_day) AS overlap_count,
       plan_discount_count - estimated_increment AS increment_gap
FROM sku_promotion_info plan, settings
