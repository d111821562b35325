-- uses: histograms
SELECT bin_no, bin_low, bin_high, height AS n_pools FROM histograms WHERE chart = 'cpr_error'
