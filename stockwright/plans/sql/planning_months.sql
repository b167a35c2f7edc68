-- uses: settings
SELECT step, (date_trunc('month', as_of) + to_months(step::INT))::DATE AS month
FROM (SELECT as_of, unnest(range(1, 7)) AS step FROM settings)
