SELECT * FROM (VALUES
    ('stockout', 1), ('critical_before_lead_time', 2), ('below_safety', 3), ('replenish', 4),
    ('overstock_aging', 5), ('no_recent_sales', 6), ('no_signal', 7), ('healthy', 8)
) labels (priority, urgency)
