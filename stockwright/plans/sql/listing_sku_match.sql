-- uses: likely_skus
SELECT id, marketplace_sku_no, match_kind, if(match_kind = 'exact', marketplace_sku_no, likely_sku_no) AS sku_no
FROM (
    SELECT *,
           CASE WHEN marketplace_sku_no IN (SELECT sku_no FROM sku_info) THEN 'exact'
                WHEN likely_sku_no IS NOT NULL THEN 'normalised'
                WHEN spu_no IN (SELECT spu_no FROM sku_info WHERE sku_no IS NOT NULL) THEN 'spu_only'
                ELSE 'none' END AS match_kind
    FROM marketplace_sku_info LEFT JOIN likely_skus ON code = marketplace_sku_no
)
