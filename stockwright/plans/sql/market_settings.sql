SELECT coalesce(max(sales_date), current_date) AS as_of, 60 AS lookback,
       30 AS default_lead, 45 AS default_target, 14 AS default_safety, 89 AS horizon,
       'Zelvo' AS only_marketplace, 'US' AS only_country, true AS keep_healthy
FROM sales_info
