-- Tape rows and updates that have a key, marked if current before and after the feed.
-- uses: typed_tape, typed_updates
WITH deliveries AS (
    SELECT loan_tape.*, act_period_dt, zb_dte_dt, typed_tape.orig_rate AS rate
    FROM loan_tape JOIN typed_tape USING (row_id)
    UNION ALL BY NAME
    SELECT DISTINCT tape_updates.*, act_period_dt, zb_dte_dt, typed.orig_rate AS rate
    FROM tape_updates JOIN (SELECT DISTINCT * FROM typed_updates) typed USING (update_id)
)
SELECT
    *,
    CASE
        WHEN count(update_id) OVER rivals = 0 THEN 'kept'
        WHEN count(row_id) OVER rivals = 0 THEN 'inserted'
        ELSE 'updated'
    END AS change_type,
    row_id = max(row_id) OVER rivals AS current_before,
    row_number() OVER (rivals ORDER BY sent_at DESC NULLS LAST, update_id DESC, row_id DESC) = 1
        AS current_after
FROM deliveries
WHERE loan_id IS NOT NULL AND act_period_dt IS NOT NULL
WINDOW rivals AS (PARTITION BY loan_id, act_period_dt)
