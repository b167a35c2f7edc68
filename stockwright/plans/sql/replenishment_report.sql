-- uses: ranked_report
SELECT * EXCLUDE (position) FROM ranked_report ORDER BY position
