SELECT *, promotion_start_date AS first_day, promotion_end_date AS final_day
FROM sku_promotion_info
WHERE sku_no IS NOT NULL AND promotion_start_date <= promotion_end_date
