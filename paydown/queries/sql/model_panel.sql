-- uses: shocked_features
SELECT * EXCLUDE (shock_bp, features)
FROM shocked_features
WHERE shock_bp = 0 AND list_count(features) = 20
