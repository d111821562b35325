-- Pool speeds under each stored model.
-- uses: scored_panel
SELECT
    model_name, year_month, coupon_bucket,
    avg(smm_pred) AS smm_model,
    avg(y_next) AS smm_actual,
    count(*) AS n_loans,
    100 * (1 - pow(1 - smm_model, 12)) AS cpr_model,
    100 * (1 - pow(1 - smm_actual, 12)) AS cpr_actual
FROM scored_panel
GROUP BY 1, 2, 3
