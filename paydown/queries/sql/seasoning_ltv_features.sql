-- uses: prepayment_labels, clean_loan_months
SELECT
    row_id, loan_id,
    date_diff('month', min(act_period_dt) OVER (PARTITION BY loan_id), act_period_dt)::INT AS age_m,
    if(age_m > 30, 1, age_m / 30) AS seasoning_ramp,
    if(month(act_period_dt) IN (6, 12), 0, sin(2 * pi() * month(act_period_dt) / 12)) AS season_sin,
    if(month(act_period_dt) IN (3, 9), 0, cos(2 * pi() * month(act_period_dt) / 12)) AS season_cos,
    coalesce(month(act_period_dt) IN (6, 7, 8), false)::INT AS is_summer,
    CASE
        WHEN orig_upb = 0 THEN if(current_upb * ltv > 0, 200, NULL)
        WHEN current_upb * ltv / orig_upb > 200 THEN 200
        ELSE current_upb * ltv / orig_upb
    END AS current_ltv,
    CASE WHEN orig_upb > -1 THEN ln(1 + orig_upb) END AS log_orig_upb,
    CASE WHEN ltv > 0 AND ltv <= 200
        THEN greatest(1, least(6, ceil((ltv - 50) / 10)))
    END AS ltv_bin
FROM clean_loan_months SEMI JOIN prepayment_labels USING (row_id)
