-- uses: upload_headers
SELECT upload_id, row_no, header, cell
FROM (
    SELECT upload_id, row_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM (SELECT *, row_number() OVER (ORDER BY upload_id, cells) AS row_no
          FROM forecast_sheet_rows WHERE sheet_name = '预测明细')
)
JOIN upload_headers USING (upload_id, place)
WHERE cell NOT IN ('', 'NaN', 'NaT')
