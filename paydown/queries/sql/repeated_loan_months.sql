-- uses: typed_tape
WITH repeated AS (
    SELECT loan_tape.* EXCLUDE (act_period, file_quarter), act_period_dt
    FROM loan_tape JOIN typed_tape USING (row_id)
    WHERE loan_tape.loan_id IS NOT NULL AND act_period_dt IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY loan_tape.loan_id, act_period_dt) > 1
), cells AS (
    FROM repeated UNPIVOT INCLUDE NULLS (
        written FOR field IN (COLUMNS(* EXCLUDE (row_id, loan_id, act_period_dt)))
    )
), versions AS (
    SELECT loan_id, act_period_dt, row_id, list(written ORDER BY field) AS version
    FROM cells GROUP BY ALL
), fields AS (
    SELECT loan_id, act_period_dt, field, count(DISTINCT [written]) > 1 AS differs
    FROM cells GROUP BY ALL
), differing AS (
    SELECT loan_id, act_period_dt, list(field ORDER BY field) FILTER (differs) AS names
    FROM fields GROUP BY ALL
)
SELECT
    loan_id, act_period_dt,
    count(*) AS n_rows,
    count(DISTINCT version) AS n_versions,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id,
    coalesce(names, []) AS differing_fields
FROM versions JOIN differing USING (loan_id, act_period_dt)
GROUP BY ALL
