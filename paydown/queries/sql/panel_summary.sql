-- uses: model_panel
SELECT year_month, count(*) AS n_rows, sum(y_next)::BIGINT AS n_prepay, avg(y_next) AS prepay_rate
FROM model_panel
GROUP BY ALL
