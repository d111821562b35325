-- uses: prepayment_labels
SELECT
    loan_id,
    lag(act_period_dt) OVER (PARTITION BY loan_id ORDER BY act_period_dt) AS month_before,
    act_period_dt AS month_after,
    (date_diff('month', month_before, act_period_dt) - 1)::INT AS n_missing,
    max(event_prepay) = 1 AS ends_in_prepay
FROM prepayment_labels
WHERE act_period_dt IS NOT NULL
GROUP BY loan_id, act_period_dt
QUALIFY n_missing > 0
