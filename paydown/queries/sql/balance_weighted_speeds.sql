-- uses: scored_panel, clean_loan_months
SELECT
    scored.year_month, coupon_bucket,
    count(*) AS n_loans,
    sum(current_upb) AS total_upb,
    sum(current_upb * scored.orig_rate) / total_upb AS mean_rate,
    sum(current_upb * age_m) / total_upb AS mean_age,
    sum(current_upb * smm_pred) / total_upb AS smm_model,
    sum(current_upb * y_next) / total_upb AS smm_actual,
    100 * (1 - pow(1 - smm_model, 12)) AS cpr_model,
    100 * (1 - pow(1 - smm_actual, 12)) AS cpr_actual
FROM scored_panel scored JOIN clean_loan_months USING (row_id)
WHERE model_name = 'monthly' AND current_upb > 0
GROUP BY 1, 2
