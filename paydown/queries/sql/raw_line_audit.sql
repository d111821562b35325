-- uses: split_lines
SELECT
    file_name, is_listed,
    count(*) AS n_lines,
    count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (is_broken) AS n_broken,
    count(*) FILTER (NOT is_blank AND NOT is_broken AND len(fields) < 45) AS n_short,
    count(*) FILTER (NOT is_blank AND NOT is_broken AND len(fields) >= 45) AS n_full,
    count(*) - count(DISTINCT line_text) AS n_repeated,
    max(length(line_text))::INT AS max_length
FROM split_lines
GROUP BY ALL
