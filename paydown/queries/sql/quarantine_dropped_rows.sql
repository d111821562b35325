-- uses: clean_loan_months, prepayment_labels, shocked_features, feature_names, model_panel
WITH lacking AS (
    SELECT row_id, list(feature ORDER BY feature_no) AS names
    FROM shocked_features, feature_names
    WHERE shock_bp = 0 AND act_period_dt IS NOT NULL AND features[feature_no] IS NULL
    GROUP BY ALL
)
SELECT row_id, loan_id, act_period, file_quarter, CASE
    WHEN row_id NOT IN (SELECT row_id FROM clean_loan_months) THEN 'not_fixed_rate'
    WHEN loan_id IS NULL THEN 'no_loan_id'
    WHEN row_id NOT IN (SELECT row_id FROM prepayment_labels) THEN 'censored'
    WHEN names IS NULL THEN 'bad_period'
    ELSE 'missing_feature'
END AS reason, coalesce(names, []) AS missing_features
FROM loan_tape LEFT JOIN lacking USING (row_id) ANTI JOIN model_panel USING (row_id)
