-- uses: shocked_incentives
SELECT * EXCLUDE (shock_bp) FROM shocked_incentives WHERE shock_bp = 0
