SELECT coalesce(max(sales_date), current_date) AS as_of, 60 AS lookback,
       30 AS default_lead, 45 AS default_target, 14 AS default_safety, 89 AS horizon,
       NULL::VARCHAR AS only_marketplace, NULL::VARCHAR AS only_country, false AS keep_healthy
FROM sales_info
