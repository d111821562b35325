-- uses: scored_panel
WITH tested AS (
    SELECT *, round(smm_pred, 9) AS amount, row_number() OVER (ORDER BY smm_pred) - 1 AS place
    FROM scored_panel
    WHERE model_name = 'monthly' AND split_name = 'test'
), edges AS (
    SELECT list(amount) AS edges FROM tested, range(1, 10) AS tenths(k)
    WHERE place = k * ((SELECT count(*) FROM tested) - 1) // 10
), deciles AS (
    SELECT
        len(list_filter(edges, lambda edge: edge < amount))::INT AS score_decile,
        count(*) AS n_rows,
        sum(y_next)::BIGINT AS n_prepay,
        avg(smm_pred) AS mean_score,
        avg(y_next) AS prepay_rate
    FROM tested, edges
    GROUP BY 1
)
SELECT
    *,
    prepay_rate / (nullif(sum(n_prepay) OVER (), 0) / sum(n_rows) OVER ()) AS lift,
    sum(n_prepay) OVER (ORDER BY score_decile DESC) / nullif(sum(n_prepay) OVER (), 0)
        AS captured_share
FROM deciles
