-- uses: shocked_features, shocked_scores
WITH pools AS (
    SELECT
        shock_bp, year_month, round_even(orig_rate * 2, 0) / 2 AS coupon_bucket,
        count(*) AS n_loans,
        avg(smm_pred) AS smm_model,
        100 * (1 - pow(1 - smm_model, 12)) AS cpr_model
    FROM shocked_features JOIN shocked_scores USING (shock_bp, row_id)
    WHERE model_name = 'monthly'
    GROUP BY 1, 2, 3
)
SELECT pools.*, pools.cpr_model - base.cpr_model AS cpr_change
FROM pools LEFT JOIN (FROM pools WHERE shock_bp = 0) base USING (year_month, coupon_bucket)
