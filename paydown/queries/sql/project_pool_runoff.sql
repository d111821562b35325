-- Each step's logit is the latest one plus what the moved features add to it.
-- uses: running_loans
WITH steps AS (
    SELECT
        *, age_m + elapsed AS age, month(act_period_dt + to_months(elapsed::INT)) AS season,
        least(120, burnout_months + if(refi_incentive > 0.5, elapsed, 0)) AS burnout
    FROM running_loans, range(12) AS months(elapsed)
), moves AS (
    UNPIVOT (
        SELECT
            loan_id, coupon_bucket, current_upb, logit, elapsed,
            age - steps.age_m AS age_m,
            least(1, age / 30) - steps.seasoning_ramp AS seasoning_ramp,
            age * refi_incentive - steps.age_x_incentive AS age_x_incentive,
            burnout - steps.burnout_months AS burnout_months,
            1 / (1 + burnout / 12) - steps.burnout_factor AS burnout_factor,
            sin(2 * pi() * season / 12) - steps.season_sin AS season_sin,
            cos(2 * pi() * season / 12) - steps.season_cos AS season_cos,
            (season IN (6, 7, 8))::INT - steps.is_summer AS is_summer
        FROM steps
    ) ON COLUMNS(* EXCLUDE (loan_id, coupon_bucket, current_upb, logit, elapsed))
    INTO NAME feature VALUE moved
), rescored AS (
    SELECT loan_id, coupon_bucket, current_upb, elapsed, 1 / (1 + exp(
        -logit - coalesce(sum(coefficient * moved / if(feature_std = 0, 1, feature_std)), 0)
    )) AS smm
    FROM moves LEFT JOIN (FROM model_terms WHERE model_name = 'monthly') USING (feature)
    GROUP BY loan_id, coupon_bucket, current_upb, elapsed, logit
), balances AS (
    SELECT *, current_upb * coalesce(product(1 - smm) OVER (
        PARTITION BY loan_id ORDER BY elapsed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS opening
    FROM rescored
)
SELECT
    coupon_bucket, (elapsed + 1)::INT AS step_no,
    count(*) AS n_loans,
    sum(opening) AS start_upb,
    sum(opening * smm) AS prepaid_upb,
    sum(opening * (1 - smm)) AS end_upb,
    100 * (1 - pow(end_upb / nullif(start_upb, 0), 12)) AS cpr_projected
FROM balances
GROUP BY coupon_bucket, elapsed
