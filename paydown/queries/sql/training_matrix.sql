-- uses: split_panel, time_split, feature_values, feature_scaling
WITH standardized AS (
    SELECT row_id, list((amount - feature_mean) / feature_std ORDER BY feature_no) AS features
    FROM feature_values JOIN feature_scaling USING (feature_no)
    GROUP BY ALL
)
SELECT
    row_id, split_name, y_next,
    if(y_next = 1, weight_positive, weight_negative) AS class_weight,
    standardized.features
FROM split_panel JOIN time_split USING (split_name) JOIN standardized USING (row_id)
