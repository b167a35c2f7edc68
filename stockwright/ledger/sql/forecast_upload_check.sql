-- uses: upload_cells
SELECT upload_id, ingested_at, label AS forecast_type,
       coalesce(nullif(batch_id, ''), ifnull(nullif(slug, ''), 'forecast') || strftime(ingested_at, '_%Y%m%d_%H%M%S'))
           AS batch_id,
       (SELECT count(DISTINCT row_no) FROM upload_cells WHERE upload_id = upload.upload_id) AS detail_rows,
       CASE WHEN upload_id NOT IN (SELECT upload_id FROM upload_cells) THEN 'empty'
            WHEN upload_id IN (
                SELECT upload_id FROM upload_headers GROUP BY upload_id, header
                HAVING count(*) > 1 OR ifnull(header, '') IN ('', '预测批次ID', '入库时间', '预测类型', '来源文件', '来源工作表')
            ) THEN 'bad_header'
            WHEN upload_id IN (
                SELECT upload_id FROM upload_cells
                WHERE header IN ('预测销量', '建议补货量') AND NOT regexp_full_match(cell, '-?\d+(\.\d+)?')
            ) THEN 'bad_value' END AS fault
FROM (
    SELECT *, date_trunc('second', submitted_at) AS ingested_at, ifnull(forecast_type, '销售预测') AS label,
           trim(regexp_replace(regexp_replace(label, '[\t-\r\x85\pZ]+', '_', 'g'), '[^\pL\pN_-]+', '_', 'g'), '_') AS slug
    FROM forecast_uploads
) upload
