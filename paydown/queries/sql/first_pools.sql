-- uses: pool_speeds
FROM pool_speeds ORDER BY year_month, coupon_bucket LIMIT 10
