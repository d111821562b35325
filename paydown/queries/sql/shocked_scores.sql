-- The score of every complete row under each shock and stored model.
-- uses: shocked_features, feature_names
WITH terms AS (
    SELECT *, coefficient / if(feature_std = 0, 1, feature_std) AS slope
    FROM model_terms LEFT JOIN feature_names USING (feature)
), logits AS (
    SELECT model_name, shock_bp, row_id, coalesce(fsum(slope * (CASE
        WHEN feature = 'intercept' THEN 1
        WHEN feature_no IS NOT NULL THEN features[feature_no]
        WHEN starts_with(feature, 'state_') THEN coalesce(state = feature[7:], false)::INT
        WHEN starts_with(feature, 'purpose_') THEN coalesce(purpose = feature[9:], false)::INT
        WHEN starts_with(feature, 'channel_') THEN coalesce(channel = feature[9:], false)::INT
    END - feature_mean)), 0) AS logit
    FROM shocked_features, terms
    WHERE list_count(features) = 20 AND (shock_bp = 0 OR model_name = 'monthly')
    GROUP BY ALL
)
SELECT *, 1 / (1 + exp(-logit)) AS smm_pred FROM logits
