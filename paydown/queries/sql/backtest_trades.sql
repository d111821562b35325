-- uses: varied_trades
SELECT * EXCLUDE (model_name, z_scale, band)
FROM varied_trades
WHERE model_name = 'monthly' AND z_scale = 5 AND band = 2
