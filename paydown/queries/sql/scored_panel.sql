-- The panel once per stored model, with that model's scores.
-- uses: split_panel, shocked_scores
FROM split_panel JOIN shocked_scores USING (shock_bp, row_id)
