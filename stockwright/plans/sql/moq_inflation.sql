-- uses: sku_replenishment
SELECT sku_no, raw_replenishment_qty, supplier_moq, recommended_qty,
       recommended_qty - raw_replenishment_qty AS excess_qty,
       recommended_qty / raw_replenishment_qty AS inflation_ratio,
       inflation_ratio >= 2 AS moq_driven,
       if(sales_qty > 0, excess_qty * 60 / sales_qty, NULL) AS excess_days
FROM sku_replenishment
WHERE recommended_qty > raw_replenishment_qty
