-- uses: portfolio_pnl_series
SELECT
    (year_month || '-01')::DATE AS month_start,
    count(*) AS n_rows,
    sum(pnl_filled) AS pnl,
    avg(cum_pnl) AS mean_cum_pnl,
    avg(rolling_sharpe) AS mean_rolling_sharpe
FROM portfolio_pnl_series
GROUP BY 1
