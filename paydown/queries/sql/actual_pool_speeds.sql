-- uses: prepayment_labels, clean_loan_months
SELECT
    labels.year_month, round_even(orig_rate * 2, 0) / 2 AS coupon_bucket,
    count(*) AS n_loans,
    sum(y_next)::BIGINT AS n_prepay,
    avg(y_next) AS smm_actual,
    100 * (1 - pow(1 - smm_actual, 12)) AS cpr_actual
FROM prepayment_labels labels JOIN clean_loan_months USING (row_id)
WHERE labels.year_month IS NOT NULL AND orig_rate IS NOT NULL
GROUP BY 1, 2
