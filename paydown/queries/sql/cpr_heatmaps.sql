-- uses: pool_speeds
WITH grid AS (
    SELECT
        year_month, coupon_bucket,
        unnest(['cpr_model', 'cpr_actual', 'cpr_error']) AS measure,
        unnest([cpr_model, cpr_actual, cpr_model - cpr_actual]) AS cell
    FROM (SELECT DISTINCT year_month FROM pool_speeds)
    JOIN (SELECT DISTINCT coupon_bucket FROM pool_speeds) ON true
    LEFT JOIN pool_speeds USING (year_month, coupon_bucket)
)
SELECT
    measure, year_month,
    list(coupon_bucket ORDER BY coupon_bucket) AS coupons,
    list(cell ORDER BY coupon_bucket) AS cells
FROM grid
GROUP BY ALL
