-- uses: scored_panel
SELECT row_id, loan_id, year_month, coupon_bucket, y_next, logit, smm_pred
FROM scored_panel
WHERE model_name = 'monthly'
