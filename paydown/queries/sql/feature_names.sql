-- The numeric features, in order.
SELECT feature, feature_no::INT AS feature_no
FROM unnest([
    'refi_incentive', 'refi_incentive_sigmoid', 'rate_ratio', 'burnout_months', 'burnout_factor',
    'age_m', 'seasoning_ramp', 'ltv', 'current_ltv', 'log_orig_upb', 'fico', 'dti',
    'season_sin', 'season_cos', 'is_summer',
    'fico_x_incentive', 'age_x_incentive', 'upb_x_incentive', 'ltv_bin', 'rate_ratio_bin'
]) WITH ORDINALITY AS names(feature, feature_no)
