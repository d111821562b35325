-- uses: split_panel
SELECT
    split_name,
    min(act_period_dt) AS first_month,
    max(act_period_dt) AS last_month,
    count(*) AS n_rows,
    sum(y_next)::BIGINT AS n_positive,
    avg(y_next) AS prepay_rate,
    if(split_name = 'train', n_rows / nullif(2 * n_positive, 0), NULL) AS weight_positive,
    if(split_name = 'train', n_rows / nullif(2 * (n_rows - n_positive), 0), NULL) AS weight_negative
FROM split_panel
GROUP BY split_name
