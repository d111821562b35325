-- The update feed, all products, with readable numbers as doubles and readable months as dates.
SELECT
    * EXCLUDE (orig_rate, current_upb, curr_rate, rem_months, ocltv),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('^(orig_rate|current_upb|curr_rate|rem_months|ocltv)$'),
        '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
    ) AS DOUBLE), 'inf'), '-inf') AS "\1",
    list_filter([try_strptime(regexp_extract(
        lpad(COLUMNS('^(act_period|zb_dte)$'), 6, '0'), '^[0-9]{6}$'
    ), '%m%Y')::DATE], lambda day: year(day) BETWEEN 1678 AND 2261)[1] AS "\1_dt",
    list_filter([try_strptime(regexp_extract(
        COLUMNS('^(orig_date|first_pay|matr_dt)$'), '^[0-9]{6}$'
    ), '%Y%m')::DATE], lambda day: year(day) BETWEEN 1678 AND 2261)[1] AS "\1_dt"
FROM tape_updates
