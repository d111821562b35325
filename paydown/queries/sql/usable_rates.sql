-- The market rates that have a valid month and a number.
SELECT *, (year_month || '-01')::DATE AS rate_date
FROM market_rates
WHERE regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND NOT isnan(market_rate)
