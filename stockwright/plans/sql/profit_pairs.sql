-- uses: window_lines
SELECT profit.*
FROM profit_info profit
JOIN window_lines USING (platform_order_no, sku_no)
JOIN settings ON (only_marketplace IS NULL OR profit.marketplace = only_marketplace)
             AND (only_country IS NULL OR profit.country = only_country)
