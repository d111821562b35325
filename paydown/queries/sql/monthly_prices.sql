-- uses: quoted_prices
SELECT year_month, coupon_bucket, avg(price) AS price, count(*) AS n_quotes
FROM quoted_prices
GROUP BY ALL
