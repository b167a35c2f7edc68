-- uses: sku_replenishment, sku_capacities
SELECT sku_no, recommended_qty, supplier_moq, production_capacity,
       CASE WHEN recommended_qty > production_capacity THEN 'over'
            WHEN recommended_qty <= production_capacity THEN 'within'
            ELSE 'unknown' END AS status,
       CASE status WHEN 'over' THEN recommended_qty - production_capacity WHEN 'within' THEN 0 END AS shortfall_qty,
       ifnull(supplier_moq > production_capacity, false) AS moq_exceeds_capacity
FROM sku_replenishment LEFT JOIN sku_capacities USING (sku_no)
WHERE recommended_qty > 0
