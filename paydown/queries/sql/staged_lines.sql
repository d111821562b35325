-- The staged fields of each record in the listed quarters' files.
-- uses: split_lines
WITH unquoted AS (
    SELECT *, list_transform(fields, lambda field: if(
        starts_with(field, '"'), replace(field[2:-2], '""', '"'), field
    )) AS texts
    FROM split_lines
    WHERE is_listed AND NOT is_blank AND NOT is_broken
), present AS (
    SELECT *, list_transform(texts, lambda field: if(field IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ), NULL, field)) AS cells
    FROM unquoted
)
SELECT
    line_id, cells[2] AS loan_id, cells[3] AS act_period, cells[4] AS channel,
    cells[8] AS orig_rate, cells[10] AS orig_upb, cells[12] AS current_upb, cells[13] AS orig_term,
    cells[20] AS oltv, cells[23] AS dti, cells[24] AS cscore_b, cells[27] AS purpose,
    cells[31] AS state, cells[35] AS product, cells[44] AS zero_bal_code, cells[45] AS zb_dte,
    file_name[:6] AS file_quarter
FROM present
