-- uses: grouped_lines
SELECT sales_group, sales_date, count(*) AS line_count,
       ifnull(sum(sales_qty) FILTER (sales_qty > 0), 0)::BIGINT AS sold_qty,
       ifnull(-sum(sales_qty) FILTER (sales_qty < 0), 0)::BIGINT AS returned_qty
FROM grouped_lines
WHERE sales_date IS NOT NULL
GROUP BY sales_group, sales_date
