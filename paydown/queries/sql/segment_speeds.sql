-- uses: scored_panel
SELECT
    grouping(state, purpose, channel)::INT AS rolled_up, state, purpose, channel,
    count(*) AS n_rows,
    count(DISTINCT loan_id) AS n_distinct_loans,
    sum(y_next)::BIGINT AS n_prepay,
    100 * (1 - pow(1 - avg(smm_pred), 12)) AS cpr_model,
    100 * (1 - pow(1 - avg(y_next), 12)) AS cpr_actual
FROM scored_panel
WHERE model_name = 'monthly'
GROUP BY CUBE (state, purpose, channel)
HAVING count(*) > 0
