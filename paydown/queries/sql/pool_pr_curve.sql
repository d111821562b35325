-- uses: pool_thresholds
WITH points AS (
    SELECT
        threshold,
        hits / (hits + false_alarms) AS "precision",
        hits / nullif(max(hits) OVER (), 0) AS recall
    FROM pool_thresholds
    UNION ALL
    SELECT DISTINCT NULL, 1, 0 FROM pool_thresholds
)
SELECT (row_number() OVER (ORDER BY threshold NULLS LAST) - 1)::INT AS point_no, * FROM points
