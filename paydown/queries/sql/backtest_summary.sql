-- uses: backtest_parameter_grid
SELECT * EXCLUDE (model_name, z_scale, band)
FROM backtest_parameter_grid
WHERE model_name = 'monthly' AND z_scale = 5 AND band = 2
