-- Two hundred points of a Gaussian kernel density for each set of charted values.
-- uses: charted_values
WITH points AS (
    SELECT *, low + point * ((high - low) / 199) AS place
    FROM charted_values, range(200) AS points(point)
    WHERE varies
)
SELECT
    chart, point::INT AS point_no, place,
    avg(exp(-pow((place - amount) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS mean,
    if(mean < 1e-12, 0, mean) AS density,
    density * count(*) * max(high - low) / 40 AS scaled_count
FROM points
GROUP BY chart, point, place
