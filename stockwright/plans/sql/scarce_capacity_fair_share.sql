-- uses: capacity_constrained_ranking
WITH needs AS (
    SELECT sku_no, supplier_name, capacity, raw_replenishment_qty AS need_qty
    FROM capacity_constrained_ranking JOIN sku_replenishment USING (sku_no)
    WHERE capacity IS NOT NULL
),
served AS (
    SELECT *, capacity >= (SELECT sum(least(other.need_qty, own.need_qty)) FROM needs other
                           WHERE other.supplier_name = own.supplier_name) AS in_full
    FROM needs own
),
levels AS (
    SELECT supplier_name,
           (capacity - sum(if(in_full, need_qty, 0))) / nullif(count(*) FILTER (NOT in_full), 0) AS share_level
    FROM served GROUP BY supplier_name, capacity
)
SELECT sku_no, supplier_name, need_qty, if(in_full, need_qty::DOUBLE, share_level) AS granted_qty, share_level
FROM served JOIN levels USING (supplier_name)
