-- uses: backtest_trades
SELECT
    year_month, coupon_bucket,
    (row_number() OVER in_order)::INT AS trade_no,
    coalesce(pnl, 0) AS pnl_filled,
    sum(pnl_filled) OVER in_order AS cum_pnl,
    CASE WHEN trade_no >= 20 AND min(pnl_filled) OVER recent < max(pnl_filled) OVER recent
        THEN avg(pnl_filled) OVER recent / stddev_samp(pnl_filled) OVER recent
    END AS rolling_sharpe
FROM backtest_trades
WINDOW
    in_order AS (ORDER BY year_month, coupon_bucket),
    recent AS (ORDER BY year_month, coupon_bucket ROWS 19 PRECEDING)
