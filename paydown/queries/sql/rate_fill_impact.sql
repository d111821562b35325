-- uses: market_rate_fill, market_rate_asof, clean_loan_months
SELECT
    filled.year_month, known.market_rate AS latest_known_rate,
    count(*) AS n_rows,
    min(filled.market_rate) AS min_filled_rate,
    avg(filled.market_rate) AS mean_filled_rate,
    max(filled.market_rate) AS max_filled_rate,
    count(*) FILTER (
        coalesce(orig_rate - filled.market_rate > 0.5, false)
            <> coalesce(orig_rate - known.market_rate > 0.5, false)
    ) AS n_flipped
FROM market_rate_fill filled
JOIN market_rate_asof known USING (row_id)
JOIN clean_loan_months USING (row_id)
WHERE rate_source <> 'direct' AND filled.year_month IS NOT NULL
GROUP BY ALL
