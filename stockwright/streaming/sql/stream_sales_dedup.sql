SELECT DISTINCT * EXCLUDE (id, synced_at) FROM sales_info WHERE platform_order_no IS NOT NULL
