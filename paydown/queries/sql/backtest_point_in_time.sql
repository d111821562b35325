-- uses: priced_pools
WITH positioned AS (
    SELECT
        year_month, coupon_bucket, cpr_model, price,
        CASE WHEN min(price) OVER so_far = max(price) OVER so_far THEN 0
            ELSE (price - avg(price) OVER so_far) / stddev_samp(price) OVER so_far
        END AS price_z,
        avg(cpr_model) OVER (ORDER BY year_month) - 5 * price_z AS cpr_implied_market,
        cpr_model - cpr_implied_market AS signal,
        (signal < -2)::INT - (signal > 2)::INT AS "position",
        price / nullif(lag(price) OVER so_far, 0) - 1 AS price_return
    FROM priced_pools
    WINDOW so_far AS (PARTITION BY coupon_bucket ORDER BY year_month)
), booked AS (
    SELECT *, price_return * lag("position") OVER (
        PARTITION BY coupon_bucket ORDER BY year_month
    ) AS pnl
    FROM positioned
)
SELECT *, CASE WHEN pnl IS NOT NULL THEN sum(pnl) OVER (
    PARTITION BY coupon_bucket ORDER BY year_month
) END AS cum_pnl
FROM booked
