-- The latest scored panel row of each active loan that still owes something.
-- uses: scored_panel, clean_loan_months, loan_outcomes
WITH latest AS (
    FROM scored_panel
    WHERE model_name = 'monthly'
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY act_period_dt DESC, row_id DESC) = 1
)
SELECT latest.*, current_upb
FROM latest JOIN loan_outcomes USING (loan_id) JOIN clean_loan_months USING (row_id)
WHERE outcome = 'active' AND current_upb > 0
