-- uses: varied_trades
WITH combinations AS (
    SELECT DISTINCT model_name, z_scale, band
    FROM model_terms, unnest([2, 5, 10]) AS scales(z_scale), unnest([0, 1, 2, 4]) AS bands(band)
)
SELECT
    model_name, z_scale, band,
    count(*) FILTER ("position" <> 0) AS n_trades,
    count(*) FILTER (pnl > 0) AS n_wins,
    100 * n_wins / nullif(n_trades, 0) AS win_rate,
    coalesce(sum(pnl), 0) AS total_pnl,
    avg(pnl) AS mean_pnl,
    if(stddev_samp(pnl) > 0, avg(pnl) / stddev_samp(pnl) * sqrt(12), 0) AS sharpe
FROM combinations LEFT JOIN varied_trades USING (model_name, z_scale, band)
GROUP BY 1, 2, 3
