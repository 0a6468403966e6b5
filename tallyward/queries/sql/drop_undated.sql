-- uses: typed_returns
SELECT row_id, period, date FROM typed_returns WHERE date IS NOT NULL
