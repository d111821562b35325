-- uses: running_loans
SELECT
    state,
    (row_number() OVER (
        PARTITION BY state ORDER BY round(smm_pred * current_upb, 6) DESC, loan_id
    ))::INT AS risk_rank,
    loan_id, year_month, current_upb, smm_pred, smm_pred * current_upb AS expected_upb
FROM running_loans
WHERE state IS NOT NULL
QUALIFY risk_rank <= 25
