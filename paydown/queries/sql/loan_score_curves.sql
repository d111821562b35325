-- uses: scored_panel
WITH points AS (
    SELECT round(smm_pred * 1e6)::BIGINT AS score_millionths, sum(y_next) AS p, sum(1 - y_next) AS n
    FROM scored_panel
    WHERE model_name = 'monthly' AND split_name = 'test'
    GROUP BY ALL
)
SELECT
    score_millionths,
    (sum(p) OVER falling)::BIGINT AS true_positives,
    (sum(n) OVER falling)::BIGINT AS false_positives,
    true_positives / nullif(sum(p) OVER (), 0) AS tpr,
    false_positives / nullif(sum(n) OVER (), 0) AS fpr,
    true_positives / (true_positives + false_positives) AS "precision"
FROM points
WINDOW falling AS (ORDER BY score_millionths DESC)
