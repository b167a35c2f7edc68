-- uses: ranked_report
SELECT priority, row_number() OVER (ORDER BY priority) AS position, count(*) AS row_count
FROM ranked_report
GROUP BY priority
