-- uses: model_panel
WITH sorted AS (
    SELECT ltv, row_number() OVER (ORDER BY ltv) - 1 AS place, count(*) OVER () AS n
    FROM model_panel
), edges AS (
    SELECT list(ltv) AS edges FROM sorted, range(1, 10) AS tenths(k) WHERE place = k * (n - 1) // 10
)
SELECT
    len(list_filter(edges, lambda edge: edge < ltv))::INT AS ltv_decile,
    min(ltv) AS min_ltv,
    max(ltv) AS max_ltv,
    count(*) AS n_rows,
    sum(y_next)::BIGINT AS n_prepay,
    avg(y_next) AS prepay_rate
FROM model_panel, edges
GROUP BY 1
