-- The panel with each row's feature list, coupon and side of the time split.
-- uses: shocked_features
SELECT
    *,
    round_even(orig_rate * 2, 0) / 2 AS coupon_bucket,
    if(rank() OVER (ORDER BY act_period_dt) - 1 <= 4 * (count(*) OVER () - 1) // 5, 'train', 'test')
        AS split_name
FROM shocked_features
WHERE shock_bp = 0 AND list_count(features) = 20
