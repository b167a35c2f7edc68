-- uses: market_settings as settings, replenishment_report
SELECT * FROM replenishment_report
