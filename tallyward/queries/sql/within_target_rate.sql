-- uses: typed_returns
SELECT row_id, att_type1, over4hr_type1, type1_4hr_pct FROM typed_returns
