SELECT
    (row_number() OVER (ORDER BY abs(coefficient) DESC, feature))::INT AS importance_rank,
    feature, coefficient, abs(coefficient) AS abs_coefficient
FROM model_terms
WHERE model_name = 'balanced' AND feature <> 'intercept'
QUALIFY importance_rank <= 25
