-- uses: split_panel, feature_names
WITH variables AS (
    FROM feature_names UNION ALL SELECT 'y_next', 21
), observations AS (
    SELECT list_append(features, y_next) AS amounts FROM split_panel
), paired AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b,
        amounts[a.feature_no] AS x, amounts[b.feature_no] AS y
    FROM variables a JOIN variables b ON a.feature < b.feature LEFT JOIN observations ON true
)
SELECT
    feature_a, feature_b,
    count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired
GROUP BY ALL
