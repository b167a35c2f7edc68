SELECT DATE '2025-11-30' AS as_of, 30 AS lookback,
       21 AS default_lead, 30 AS default_target, 7 AS default_safety, 58 AS horizon,
       NULL::VARCHAR AS only_marketplace, NULL::VARCHAR AS only_country, false AS keep_healthy
