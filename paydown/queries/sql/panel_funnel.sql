-- uses: clean_loan_months, prepayment_labels, model_panel
SELECT
    file_quarter,
    count(*) AS n_staged,
    count(clean.row_id) AS n_fixed_rate,
    count(labels.row_id) AS n_labelled,
    count(panel.row_id) AS n_panel,
    avg(labels.y_next) AS labelled_rate,
    avg(panel.y_next) AS panel_rate
FROM loan_tape tape
LEFT JOIN clean_loan_months clean ON clean.row_id = tape.row_id
LEFT JOIN prepayment_labels labels ON labels.row_id = tape.row_id
LEFT JOIN model_panel panel ON panel.row_id = tape.row_id
GROUP BY ALL
