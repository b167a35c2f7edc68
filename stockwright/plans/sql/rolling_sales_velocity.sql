WITH days AS (
    SELECT sku_no, sales_date, ifnull(sum(sales_qty), 0)::BIGINT AS day_qty FROM sales_info GROUP BY ALL
)
SELECT sku_no, this.sales_date, this.day_qty,
       (sum(earlier.day_qty) FILTER (this.sales_date - earlier.sales_date < 7))::BIGINT AS qty_7,
       (sum(earlier.day_qty) FILTER (this.sales_date - earlier.sales_date < 30))::BIGINT AS qty_30,
       sum(earlier.day_qty)::BIGINT AS qty_60,
       qty_60 / 60 AS daily_sales,
       if(qty_60 > 0, qty_7 / 7 / daily_sales, NULL) AS momentum
FROM days this JOIN days earlier USING (sku_no)
WHERE this.sales_date - earlier.sales_date BETWEEN 0 AND 59
GROUP BY sku_no, this.sales_date, this.day_qty
