-- Every labelled row under each shock, with its features also as one list.
-- uses: clean_loan_months, prepayment_labels, shocked_incentives, seasoning_ltv_features
WITH joined AS (
    SELECT
        shock_bp, row_id, clean.loan_id, clean.act_period_dt, clean.year_month, orig_rate, y_next,
        refi_incentive, refi_incentive_sigmoid, rate_ratio, burnout_months, burnout_factor,
        age_m, seasoning_ramp, ltv, current_ltv, log_orig_upb, fico, dti,
        season_sin, season_cos, is_summer,
        refi_incentive * fico AS fico_x_incentive,
        refi_incentive * age_m AS age_x_incentive,
        refi_incentive * log_orig_upb AS upb_x_incentive,
        ltv_bin, rate_ratio_bin, state, purpose, channel
    FROM clean_loan_months clean
    JOIN prepayment_labels USING (row_id)
    JOIN shocked_incentives USING (row_id)
    JOIN seasoning_ltv_features USING (row_id)
)
SELECT *, [
    refi_incentive, refi_incentive_sigmoid, rate_ratio, burnout_months, burnout_factor,
    age_m, seasoning_ramp, ltv, current_ltv, log_orig_upb, fico, dti,
    season_sin, season_cos, is_summer,
    fico_x_incentive, age_x_incentive, upb_x_incentive, ltv_bin, rate_ratio_bin
] AS features
FROM joined
