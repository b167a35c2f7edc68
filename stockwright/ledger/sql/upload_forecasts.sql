-- uses: upload_cells
SELECT upload_id, ifnull(sum(try_cast(cell AS DOUBLE)) FILTER (header = '预测销量'), 0) AS forecast_qty
FROM upload_cells
GROUP BY upload_id
