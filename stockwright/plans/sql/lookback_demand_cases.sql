-- uses: settings, all_skus
SELECT scenario.sku_no, lookback_days, ifnull(sum(sales_qty), 0)::BIGINT AS sales_qty
FROM (SELECT sku_no, (SELECT as_of FROM settings) AS as_of, unnest([30, 60, 90]) AS lookback_days FROM all_skus) scenario
LEFT JOIN sales_info line
    ON line.sku_no = scenario.sku_no AND sales_date > as_of - lookback_days AND sales_date <= as_of
GROUP BY ALL
