-- uses: pool_thresholds
WITH corners AS (
    SELECT threshold, hits, false_alarms
    FROM pool_thresholds
    WINDOW falling AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1 OR [p, n] IS DISTINCT FROM lead([p, n]) OVER falling
    UNION ALL
    SELECT DISTINCT NULL, 0, 0 FROM pool_thresholds
), points AS (
    SELECT
        (row_number() OVER falling - 1)::INT AS point_no, threshold,
        false_alarms / nullif(max(false_alarms) OVER (), 0) AS fpr,
        hits / nullif(max(hits) OVER (), 0) AS tpr
    FROM corners
    WINDOW falling AS (ORDER BY threshold DESC NULLS FIRST)
)
SELECT *, (
    SELECT sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2)
    FROM points a JOIN points b ON b.point_no = a.point_no + 1
) AS auc
FROM points
