-- uses: model_pools
SELECT
    len(list_filter(range(1, 10), lambda k: k / 10 < smm_model))::INT AS bin_no,
    count(*) AS n_pools,
    avg(smm_model) AS mean_score,
    avg((smm_actual > 0)::INT) AS observed_share
FROM model_pools
WHERE model_name = 'balanced'
GROUP BY 1
