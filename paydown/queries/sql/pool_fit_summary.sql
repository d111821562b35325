-- uses: pool_speeds
SELECT
    count(*) AS n_pools,
    CASE WHEN count(DISTINCT cpr_model) > 1 AND count(DISTINCT cpr_actual) > 1
        THEN corr(cpr_model, cpr_actual)
    END AS pool_correlation,
    least(min(cpr_model), min(cpr_actual)) AS cpr_low,
    greatest(max(cpr_model), max(cpr_actual)) AS cpr_high
FROM pool_speeds
