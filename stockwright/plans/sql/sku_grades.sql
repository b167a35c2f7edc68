-- uses: current_skus
SELECT sku_no, nullif(upper(trim(if(json_type(doc, '$.grade') = 'VARCHAR', doc ->> '$.grade', NULL), ' ')), '') AS grade
FROM (SELECT sku_no, if(json_valid(stock_grade_json), stock_grade_json, NULL) AS doc FROM current_skus)
