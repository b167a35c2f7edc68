-- uses: settings
SELECT sales_info.* FROM sales_info JOIN settings ON sales_date > as_of - lookback AND sales_date <= as_of
