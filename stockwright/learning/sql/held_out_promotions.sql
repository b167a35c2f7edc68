SELECT id, sku_no,
       if(promotion_end_date <= today, (
           SELECT ifnull(sum(sales_qty), 0)::BIGINT FROM sales_info
           WHERE sku_no = plan.sku_no AND sales_date BETWEEN promotion_start_date AND promotion_end_date
       ), NULL) AS actual_qty
FROM (SELECT *, (SELECT max(sales_date) FROM sales_info) AS today FROM sku_promotion_info) plan
WHERE sku_no IS NOT NULL AND promotion_start_date BETWEEN today - 179 AND promotion_end_date
