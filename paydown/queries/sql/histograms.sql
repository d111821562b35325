-- Forty bins for each set of charted values.
-- uses: charted_values
WITH bins AS (
    SELECT
        chart, amount, bin_no::INT AS bin_no,
        low + bin_no * ((high - low) / 40) AS bin_low,
        low + (bin_no + 1) * ((high - low) / 40) AS bin_high
    FROM charted_values, range(40) AS bins(bin_no)
)
SELECT
    chart, bin_no, bin_low, bin_high,
    count(*) FILTER (amount >= bin_low AND (amount < bin_high OR bin_no = 39)) AS height
FROM bins
GROUP BY chart, bin_no, bin_low, bin_high
