-- uses: split_panel, monthly_prices
WITH pools AS (
    SELECT year_month, coupon_bucket, count(*) AS size FROM split_panel GROUP BY ALL
), unmatched AS (
    FROM pools FULL JOIN monthly_prices USING (year_month, coupon_bucket)
    WHERE size IS NULL OR price IS NULL
)
SELECT year_month, coupon_bucket, CASE
    WHEN size IS NULL THEN 'no_pool'
    WHEN coupon_bucket NOT IN (SELECT coupon_bucket FROM monthly_prices) THEN 'coupon_never_quoted'
    WHEN year_month NOT IN (SELECT year_month FROM monthly_prices) THEN 'month_not_quoted'
    ELSE 'quote_missing'
END AS reason, coalesce(size, 0) AS n_loans, price
FROM unmatched
