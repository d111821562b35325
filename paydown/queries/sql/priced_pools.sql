-- uses: pool_speeds, monthly_prices
SELECT pool_speeds.*, price FROM pool_speeds JOIN monthly_prices USING (year_month, coupon_bucket)
