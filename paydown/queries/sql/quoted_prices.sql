-- One row per readable quote date and finite price of a traded coupon.
WITH dated AS (
    SELECT * EXCLUDE (quote_id, quote_date, fncl_6_5), trim(quote_date, ' ') AS written, CASE
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
            THEN try_strptime(written[:10], '%Y-%m-%d')
        WHEN regexp_full_match(written, '\d\d?/\d\d?/(\d\d){1,2}')
            THEN try_strptime(regexp_replace(written, '/(\d\d)$', '/20\1'), '%m/%d/%Y')
    END AS quoted_on
    FROM price_quotes
)
SELECT
    strftime(quoted_on, '%Y-%m') AS year_month,
    replace(heading[6:], '_', '.')::DOUBLE AS coupon_bucket,
    price
FROM dated UNPIVOT (price FOR heading IN (COLUMNS('^fncl_')))
WHERE quoted_on IS NOT NULL AND isfinite(price)
