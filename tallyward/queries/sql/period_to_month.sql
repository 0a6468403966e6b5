-- uses: typed_returns
SELECT period, date, count(*) AS n_rows FROM typed_returns GROUP BY period, date
