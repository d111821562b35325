-- uses: densities
SELECT point_no, place AS cpr_error, density, scaled_count FROM densities WHERE chart = 'cpr_error'
