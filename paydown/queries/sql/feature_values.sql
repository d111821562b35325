-- One row per panel row and model feature, dummies included.
-- uses: split_panel, feature_names
WITH levels AS (
    SELECT DISTINCT
        unnest([1, 2, 3]) AS column_no,
        unnest(['state', 'purpose', 'channel']) AS column_name,
        unnest([state, purpose, channel]) AS level
    FROM split_panel
), dummies AS (
    FROM levels WHERE level IS NOT NULL QUALIFY level > min(level) OVER (PARTITION BY column_no)
), numbered AS (
    SELECT *, (20 + row_number() OVER (ORDER BY column_no, level))::INT AS feature_no FROM dummies
)
SELECT row_id, split_name, feature, feature_no, features[feature_no] AS amount
FROM split_panel, feature_names
UNION ALL
SELECT
    row_id, split_name, column_name || '_' || level, feature_no,
    coalesce([state, purpose, channel][column_no] = level, false)::INT
FROM split_panel, numbered
