-- uses: histograms, densities
SELECT 'histogram' AS series, bin_no AS point_no, bin_low AS pnl, height::DOUBLE AS height
FROM histograms
WHERE chart = 'pnl'
UNION ALL
SELECT 'density', point_no, place, scaled_count FROM densities WHERE chart = 'pnl'
