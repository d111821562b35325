-- The trades under every stored model, price scale and band.
-- uses: model_pools, monthly_prices
WITH positioned AS (
    SELECT
        model_pools.*, price, z_scale, band,
        CASE WHEN min(price) OVER coupon = max(price) OVER coupon THEN 0
            ELSE (price - avg(price) OVER coupon) / stddev_samp(price) OVER coupon
        END AS price_z,
        avg(cpr_model) OVER (PARTITION BY model_name) - z_scale * price_z AS cpr_implied_market,
        cpr_model - cpr_implied_market AS signal,
        (signal < -band)::INT - (signal > band)::INT AS "position",
        price / nullif(lag(price) OVER (coupon ORDER BY year_month), 0) - 1 AS price_return
    FROM model_pools JOIN monthly_prices USING (year_month, coupon_bucket),
        unnest([2, 5, 10]) AS scales(z_scale), unnest([0, 1, 2, 4]) AS bands(band)
    WINDOW coupon AS (PARTITION BY model_name, z_scale, band, coupon_bucket)
), booked AS (
    SELECT *, price_return * lag("position") OVER (
        PARTITION BY model_name, z_scale, band, coupon_bucket ORDER BY year_month
    ) AS pnl
    FROM positioned
)
SELECT *, CASE WHEN pnl IS NOT NULL THEN sum(pnl) OVER (
    PARTITION BY model_name, z_scale, band, coupon_bucket ORDER BY year_month
) END AS cum_pnl
FROM booked
