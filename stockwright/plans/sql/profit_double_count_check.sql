-- uses: profit_pairs
SELECT sku_no, count(*) AS profit_rows, sum(k)::BIGINT AS counted_rows,
       sum(k * profit)::DECIMAL(28,2) AS reported_profit, sum(profit)::DECIMAL(28,2) AS single_profit,
       (reported_profit < 0) <> (single_profit < 0) AS sign_flips
FROM (SELECT id, sku_no, ifnull(marketplace_profit, 0) AS profit, count(*) AS k FROM profit_pairs GROUP BY ALL)
GROUP BY sku_no
HAVING max(k) > 1
