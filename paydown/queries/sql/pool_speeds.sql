-- uses: model_pools
SELECT * EXCLUDE (model_name) FROM model_pools WHERE model_name = 'monthly'
