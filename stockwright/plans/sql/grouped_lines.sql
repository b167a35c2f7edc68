SELECT line.*, coalesce(store.bu_group, 'UNASSIGNED') AS sales_group
FROM sales_info line
LEFT JOIN (
    SELECT * FROM store_info QUALIFY id = max(id) OVER (PARTITION BY store_name, marketplace, country)
) store USING (store_name, marketplace, country)
