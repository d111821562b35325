-- The rate features of every labelled row, with market rates shifted by each shock.
-- uses: market_rate_fill, clean_loan_months
WITH shocked AS (
    SELECT
        row_id, filled.loan_id, act_period_dt, orig_rate, shock_bp,
        market_rate + shock_bp::DOUBLE / 100 AS rate
    FROM market_rate_fill filled
    JOIN clean_loan_months USING (row_id), unnest([-100, -50, 0, 50, 100]) AS shocks(shock_bp)
), bounded AS (
    SELECT
        *,
        CASE WHEN orig_rate - rate IS NOT NULL THEN greatest(-5, least(5, orig_rate - rate))
        END AS refi_incentive,
        CASE
            WHEN orig_rate IS NULL OR rate IS NULL OR (rate = 0 AND orig_rate = 0) THEN NULL
            WHEN rate = 0 THEN if(orig_rate > 0, 2, 0.5)
            ELSE greatest(0.5, least(2, orig_rate / rate))
        END AS rate_ratio,
        coalesce(refi_incentive > 0.5, false)::INT AS in_money
    FROM shocked
)
SELECT
    shock_bp, row_id, loan_id, refi_incentive,
    1 / (1 + exp(-2 * (refi_incentive - 0.5))) AS refi_incentive_sigmoid,
    rate_ratio,
    1::DOUBLE + (rate_ratio > 0.8)::INT + (rate_ratio > 0.9)::INT + (rate_ratio > 1)::INT
        + (rate_ratio > 1.1)::INT AS rate_ratio_bin,
    in_money,
    least(120, sum(in_money) OVER loan)::INT AS burnout_months,
    1 / (1 + burnout_months / 12) AS burnout_factor
FROM bounded
WINDOW loan AS (PARTITION BY shock_bp, loan_id ORDER BY act_period_dt NULLS LAST, row_id)
