-- The staged tape, all products, with readable numbers as doubles and readable months as dates.
SELECT
    * EXCLUDE (orig_rate, orig_upb, current_upb, orig_term, oltv, dti, cscore_b),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('^(orig_rate|orig_upb|current_upb|orig_term|oltv|dti|cscore_b)$'),
        '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
    ) AS DOUBLE), 'inf'), '-inf') AS "\1",
    list_filter([try_strptime(regexp_extract(
        lpad(COLUMNS('^(act_period|zb_dte)$'), 6, '0'), '^[0-9]{6}$'
    ), '%m%Y')::DATE], lambda day: year(day) BETWEEN 1678 AND 2261)[1] AS "\1_dt"
FROM loan_tape
