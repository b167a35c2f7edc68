-- uses: sales_group_velocity, sku_stock_position
SELECT sales_group, sku_no, sales_qty, stock AS stock_position_qty,
       (floor(stock * so_far / overall) - floor(stock * (so_far - sales_qty) / overall))::BIGINT AS allocated_qty
FROM (
    SELECT sales_group, sku_no, sales_qty, ifnull(stock_position_qty, 0) AS stock,
           sum(sales_qty) OVER (PARTITION BY sku_no ORDER BY sales_group) AS so_far,
           sum(sales_qty) OVER (PARTITION BY sku_no) AS overall
    FROM sales_group_velocity LEFT JOIN sku_stock_position USING (sku_no)
    WHERE sales_qty > 0
)
