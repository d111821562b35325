-- uses: pool_speeds
SELECT
    (year_month || '-01')::DATE AS month_start,
    count(*) AS n_pools,
    avg(cpr_model) AS cpr_model,
    avg(cpr_actual) AS cpr_actual
FROM pool_speeds
GROUP BY 1
