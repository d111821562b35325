-- The AUC comes from the rank sum of the positive rows, ties taking their mean rank.
-- uses: scored_panel
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scored_panel
    WINDOW by_score AS (PARTITION BY model_name, split_name ORDER BY round(smm_pred, 9))
)
SELECT
    model_name, split_name,
    count(*) AS n_rows,
    sum(y_next)::BIGINT AS n_positive,
    avg(smm_pred) AS mean_score,
    avg(pow(smm_pred - y_next, 2)) AS brier,
    (sum(mean_rank * y_next) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n_rows - n_positive), 0) AS auc
FROM ranked
GROUP BY model_name, split_name
