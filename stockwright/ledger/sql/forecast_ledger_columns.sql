-- uses: stored_uploads
WITH offered AS (
    SELECT upload_id, place, header FROM upload_headers
    UNION ALL SELECT upload_id, unnest(range(-5, 0)), unnest(['预测批次ID', '入库时间', '预测类型', '来源文件', '来源工作表'])
    FROM forecast_uploads
),
brought AS (
    SELECT header, upload_id, turn, place FROM offered JOIN decided_uploads USING (upload_id)
    WHERE accepted
    QUALIFY turn = min(turn) OVER (PARTITION BY header)
)
SELECT header AS column_name, (row_number() OVER (ORDER BY turn, place))::INT AS position, upload_id AS first_upload_id,
       CASE WHEN header = '入库时间' THEN 'timestamp'
            WHEN header IN ('预测销量', '建议补货量') AND turn = min(turn) OVER () THEN 'number'
            ELSE 'text' END AS kind,
       (SELECT count(DISTINCT row_no) FROM upload_cells SEMI JOIN stored_uploads USING (upload_id)
        WHERE brought.place < 0 OR upload_cells.header = brought.header) AS filled_rows
FROM brought
