-- uses: sku_earnings, sku_replenishment, current_skus
SELECT sku_no, priority, recommended_qty, category_name, net_sales_amount, margin, category_margin
FROM (
    SELECT *, marketplace_profit / net_sales_amount AS margin,
           sum(marketplace_profit) OVER category / sum(net_sales_amount) OVER category AS category_margin
    FROM (
        SELECT sku_earnings.*, ifnull(category_name, 'UNKNOWN') AS category_name
        FROM sku_earnings LEFT JOIN current_skus USING (sku_no)
    )
    WINDOW category AS (PARTITION BY category_name)
)
JOIN sku_replenishment USING (sku_no)
WHERE recommended_qty > 0 AND margin >= 0 AND margin < category_margin / 2
