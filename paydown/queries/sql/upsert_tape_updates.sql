-- uses: keyed_deliveries
SELECT
    loan_id, act_period, channel, orig_rate, orig_upb, current_upb, orig_term, oltv, dti, cscore_b,
    purpose, state, product, zero_bal_code, zb_dte, act_period_dt, change_type, sent_at
FROM keyed_deliveries
WHERE current_after
