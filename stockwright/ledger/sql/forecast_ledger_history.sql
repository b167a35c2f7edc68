-- uses: stored_uploads
SELECT batch_id, ingested_at, forecast_type, source_file, '预测明细' AS source_sheet,
       max(cell) FILTER (header = '销售小组') AS sales_group,
       max(cell) FILTER (header = 'SKU') AS sku_no,
       max(cell) FILTER (header = '月份') AS month,
       (max(cell) FILTER (header = '预测销量'))::DOUBLE AS forecast_qty,
       (max(cell) FILTER (header = '建议补货量'))::DOUBLE AS order_qty,
       max(cell) FILTER (header = '备货等级') AS stock_grade,
       max(cell) FILTER (header = '备注') AS note,
       max(cell) FILTER (header = '促销增量') AS promo_extra
FROM stored_uploads JOIN upload_cells USING (upload_id)
GROUP BY batch_id, ingested_at, forecast_type, source_file, row_no
