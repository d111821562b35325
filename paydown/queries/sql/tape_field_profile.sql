-- uses: typed_tape
WITH texts AS (
    FROM loan_tape UNPIVOT INCLUDE NULLS (
        written FOR field_name IN (COLUMNS(* EXCLUDE (row_id, file_quarter)))
    )
), numbers AS (
    SELECT row_id, field_name, number, number IS NULL AS bad_number
    FROM typed_tape UNPIVOT INCLUDE NULLS (
        number FOR field_name IN (orig_rate, orig_upb, current_upb, orig_term, oltv, dti, cscore_b)
    )
), months AS (
    SELECT row_id, 'act_period' AS field_name, act_period_dt IS NULL AS bad_month FROM typed_tape
    UNION ALL
    SELECT row_id, 'zb_dte', zb_dte_dt IS NULL FROM typed_tape
)
SELECT
    file_quarter, field_name,
    count(*) AS n_rows,
    count(*) - count(written) AS n_null,
    count(DISTINCT written) AS n_distinct,
    count(written) FILTER (bad_number OR bad_month) AS n_unreadable,
    min(number) AS min_value,
    max(number) AS max_value
FROM texts LEFT JOIN numbers USING (row_id, field_name) LEFT JOIN months USING (row_id, field_name)
GROUP BY ALL
