-- uses: prepayment_events
SELECT
    row_id, loan_id, act_period_dt, year_month, event_prepay,
    lead(event_prepay, 1, 0) OVER loan AS y_next
FROM prepayment_events
WINDOW loan AS (PARTITION BY loan_id ORDER BY act_period_dt NULLS LAST, row_id)
QUALIFY sum(event_prepay) OVER loan < 2
