-- uses: typed_tape
SELECT
    row_id, loan_id, act_period_dt, strftime(act_period_dt, '%Y-%m') AS year_month,
    orig_rate, orig_upb, current_upb, orig_term, oltv AS ltv, dti, cscore_b AS fico,
    state, purpose, channel, zero_bal_code AS zb_code, zb_dte_dt AS zb_date_dt
FROM typed_tape
WHERE upper(product) = 'FRM'
