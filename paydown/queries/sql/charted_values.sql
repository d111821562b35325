-- The two sets of values that get a histogram and a density, with their range and bandwidth.
-- uses: pool_speeds, backtest_trades
WITH amounts AS (
    SELECT 'cpr_error' AS chart, cpr_model - cpr_actual AS amount FROM pool_speeds
    UNION ALL
    SELECT 'pnl', coalesce(pnl, 0) FROM backtest_trades
)
SELECT
    *,
    min(amount) OVER whole < max(amount) OVER whole AS varies,
    min(amount) OVER whole - if(varies, 0, 0.5) AS low,
    max(amount) OVER whole + if(varies, 0, 0.5) AS high,
    stddev_samp(amount) OVER whole * pow(count(*) OVER whole, -0.2) AS bandwidth
FROM amounts
WINDOW whole AS (PARTITION BY chart)
