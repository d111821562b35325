-- uses: scored_panel, time_split
WITH prior AS (
    SELECT ln(nullif(n_positive, 0) / nullif(n_rows - n_positive, 0)) AS prior_shift
    FROM time_split
    WHERE split_name = 'train'
)
SELECT
    year_month, coupon_bucket,
    count(*) AS n_loans,
    prior_shift,
    100 * (1 - pow(1 - avg(smm_pred), 12)) AS cpr_balanced,
    100 * (1 - pow(1 - avg(1 / (1 + exp(-logit - prior_shift))), 12)) AS cpr_corrected,
    100 * (1 - pow(1 - avg(y_next), 12)) AS cpr_actual
FROM scored_panel, prior
WHERE model_name = 'balanced'
GROUP BY ALL
