-- Each raw loan line with its kind and its fields as written.
SELECT
    *,
    regexp_full_match(line_text, ' *') AS is_blank,
    NOT regexp_full_match(line_text || '|', '(("([^"]|"")*"|[^"|][^|]*|)\|)+') AS is_broken,
    regexp_extract_all(line_text || '|', '("([^"]|"")*"|[^"|][^|]*|)\|', 1) AS fields,
    regexp_full_match(file_name, '202[23]Q[1-4]\.csv') AS is_listed
FROM tape_lines
