-- Clean loan-months that have a loan id, with their prepayment flag.
-- uses: clean_loan_months
SELECT
    *,
    coalesce(zb_code IN ('01', '1') AND zb_date_dt = act_period_dt, false)::INT AS event_prepay
FROM clean_loan_months
WHERE loan_id IS NOT NULL
