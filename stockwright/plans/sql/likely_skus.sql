-- uses: tidy_codes
SELECT typed.code, min(listed.code) AS likely_sku_no
FROM tidy_codes typed JOIN tidy_codes listed USING (tidy)
WHERE listed.code IN (SELECT sku_no FROM sku_info)
GROUP BY typed.code
