-- uses: prepayment_events
WITH counted AS (
    FROM prepayment_events
    WHERE act_period_dt IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY loan_id, act_period_dt)
), payoffs AS (
    SELECT loan_id, min(act_period_dt) AS payoff FROM counted WHERE event_prepay = 1 GROUP BY ALL
)
SELECT this.loan_id, this.act_period_dt, this.row_id, later.event_prepay AS y_next
FROM counted this
LEFT JOIN payoffs USING (loan_id)
LEFT JOIN counted later
    ON later.loan_id = this.loan_id AND later.act_period_dt = this.act_period_dt + INTERVAL 1 MONTH
WHERE payoff IS NULL OR this.act_period_dt < payoff
