-- uses: sku_replenishment, sku_window_profit
SELECT *, profitable_low_cover::INT + promotion_ahead::INT + late_logistics::INT
          - aged_stock::INT - loss_making::INT - thin_demand::INT - moq_driven::INT AS score
FROM (
    SELECT sku_no, priority,
           ifnull(marketplace_profit > 0 AND coverage_days < lead_time_days, false) AS profitable_low_cover,
           sku_no IN (SELECT sku_no FROM sku_active_promotions) AS promotion_ahead,
           ifnull(total_delay > 0, false) AS late_logistics,
           ifnull(aged_90_qty > 0, false) AS aged_stock,
           ifnull(marketplace_profit < 0, false) AS loss_making,
           ifnull(order_count <= 1, true) AS thin_demand,
           raw_replenishment_qty > 0 AND recommended_qty >= 2 * raw_replenishment_qty AS moq_driven
    FROM sku_replenishment
    LEFT JOIN sku_window_profit USING (sku_no)
    LEFT JOIN sku_latest_aging USING (sku_no)
    LEFT JOIN sku_sales_velocity USING (sku_no)
    LEFT JOIN (SELECT sku_no, sum(delay_days) AS total_delay FROM shipping_order_info GROUP BY sku_no) USING (sku_no)
)
