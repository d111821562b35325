-- uses: clean_loan_months, usable_rates
SELECT
    row_id, loan_id, loans.year_month, rates.year_month AS rate_month, market_rate,
    date_diff('month', rate_date, act_period_dt)::INT AS months_stale
FROM clean_loan_months loans ASOF LEFT JOIN usable_rates rates ON act_period_dt >= rate_date
