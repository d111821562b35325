-- uses: feature_values
SELECT
    feature, feature_no,
    favg(amount) AS feature_mean,
    if(min(amount) = max(amount), 1, stddev_pop(amount)) AS feature_std
FROM feature_values
WHERE split_name = 'train'
GROUP BY ALL
