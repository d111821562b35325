-- uses: keyed_deliveries
WITH tapes AS (
    SELECT 'before' AS moment, * FROM keyed_deliveries WHERE current_before
    UNION ALL
    SELECT 'after', * FROM keyed_deliveries WHERE current_after
), labelled AS (
    SELECT
        moment, strftime(act_period_dt, '%Y-%m') AS year_month,
        round_even(rate * 2, 0) / 2 AS coupon_bucket,
        coalesce(zero_bal_code IN ('01', '1') AND zb_dte_dt = act_period_dt, false)::INT AS payoff,
        lead(payoff, 1, 0) OVER loan AS y_next
    FROM tapes
    WHERE upper(product) = 'FRM'
    WINDOW loan AS (PARTITION BY moment, loan_id ORDER BY act_period_dt)
    QUALIFY sum(payoff) OVER loan < 2
)
SELECT
    year_month, coupon_bucket,
    count(*) FILTER (moment = 'before') AS n_loans_before,
    count(*) FILTER (moment = 'before' AND y_next = 1) AS n_prepay_before,
    100 * (1 - pow(1 - avg(y_next) FILTER (moment = 'before'), 12)) AS cpr_before,
    count(*) FILTER (moment = 'after') AS n_loans_after,
    count(*) FILTER (moment = 'after' AND y_next = 1) AS n_prepay_after,
    100 * (1 - pow(1 - avg(y_next) FILTER (moment = 'after'), 12)) AS cpr_after,
    n_loans_before <> n_loans_after OR n_prepay_before <> n_prepay_after AS is_changed
FROM labelled
WHERE coupon_bucket IS NOT NULL
GROUP BY year_month, coupon_bucket
