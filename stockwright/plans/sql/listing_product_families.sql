WITH RECURSIVE listed AS (SELECT DISTINCT spu_no, nullif(asin_no, '') AS asin_no FROM marketplace_sku_info WHERE spu_no <> ''),
anchored AS (SELECT spu_no, min(spu_no) OVER (PARTITION BY asin_no) AS anchor FROM listed WHERE asin_no IS NOT NULL),
links (one, other) AS (SELECT spu_no, anchor FROM anchored UNION SELECT anchor, spu_no FROM anchored),
reached (spu_no, origin) AS (
    SELECT spu_no, spu_no FROM listed
    UNION SELECT other, origin FROM reached JOIN links ON one = spu_no AND other > origin
),
members AS (SELECT spu_no, min(origin) AS family_id FROM reached GROUP BY spu_no)
SELECT spu_no, family_id, family_size, family_asins
FROM members
JOIN (
    SELECT family_id, count(DISTINCT spu_no) AS family_size, count(DISTINCT asin_no) AS family_asins
    FROM members JOIN listed USING (spu_no) GROUP BY family_id
) USING (family_id)
