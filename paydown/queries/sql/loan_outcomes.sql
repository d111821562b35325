-- uses: prepayment_events
WITH dated AS (
    SELECT *, min(act_period_dt) FILTER (zb_code <> '' AND zb_date_dt = act_period_dt)
        OVER (PARTITION BY loan_id) AS exit_month
    FROM prepayment_events
    WHERE act_period_dt IS NOT NULL
)
SELECT
    loan_id,
    min(act_period_dt) AS first_month,
    max(act_period_dt) AS last_month,
    count(DISTINCT act_period_dt)::INT AS n_months,
    CASE max(event_prepay) FILTER (act_period_dt = exit_month)
        WHEN 1 THEN 'prepaid' WHEN 0 THEN 'other_exit' ELSE 'active'
    END AS outcome,
    exit_month,
    date_diff('month', first_month, coalesce(exit_month, last_month))::INT AS duration_m,
    count(*) FILTER (act_period_dt > exit_month) AS n_rows_after_exit
FROM dated
GROUP BY loan_id, exit_month
