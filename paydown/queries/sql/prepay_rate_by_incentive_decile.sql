-- uses: model_panel
WITH sorted AS (
    SELECT
        refi_incentive, count(*) OVER () AS n,
        row_number() OVER (ORDER BY refi_incentive) - 1 AS place
    FROM model_panel
), edges AS (
    SELECT list(refi_incentive) AS edges FROM sorted, range(1, 10) AS tenths(k)
    WHERE place = k * (n - 1) // 10
)
SELECT
    len(list_filter(edges, lambda edge: edge < refi_incentive))::INT AS inc_bin,
    min(refi_incentive) AS min_incentive,
    max(refi_incentive) AS max_incentive,
    count(*) AS n_rows,
    sum(y_next)::BIGINT AS n_prepay,
    avg(y_next) AS prepay_rate
FROM model_panel, edges
GROUP BY 1
