-- Per distinct pool score, the positive and negative pools with it and those flagged by it.
-- uses: pool_speeds
SELECT
    smm_model AS threshold,
    count(*) FILTER (smm_actual > 0) AS p,
    count(*) FILTER (smm_actual = 0) AS n,
    sum(p) OVER (ORDER BY smm_model DESC) AS hits,
    sum(n) OVER (ORDER BY smm_model DESC) AS false_alarms
FROM pool_speeds
GROUP BY smm_model
