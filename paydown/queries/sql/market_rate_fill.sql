-- uses: prepayment_labels, usable_rates
WITH forward AS (
    SELECT
        row_id, loan_id, act_period_dt, year_month, market_rate AS direct,
        last_value(market_rate IGNORE NULLS) OVER (
            PARTITION BY year(act_period_dt) ORDER BY loan_id, act_period_dt, row_id
        ) AS known
    FROM prepayment_labels LEFT JOIN usable_rates USING (year_month)
), backward AS (
    SELECT *, first_value(known IGNORE NULLS) OVER (
        ORDER BY loan_id, act_period_dt NULLS LAST, row_id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS market_rate
    FROM forward
)
SELECT row_id, loan_id, year_month, market_rate, CASE
    WHEN direct IS NOT NULL THEN 'direct'
    WHEN known IS NOT NULL THEN 'forward'
    WHEN market_rate IS NOT NULL THEN 'backward'
    ELSE 'none'
END AS rate_source
FROM backward
