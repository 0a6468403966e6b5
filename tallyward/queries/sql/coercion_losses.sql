-- uses: measure_cells
WITH written AS (
    SELECT row_id, measure, text
    FROM monthly_returns UNPIVOT INCLUDE NULLS (text FOR measure IN (COLUMNS('^(att|over4hr|wait|emerg)_')))
)
SELECT measure,
       count(*) FILTER (text IS NULL) AS n_null,
       count(value) AS n_read,
       count(text) FILTER (value IS NULL) AS n_lost,
       count(*) FILTER (value < 0) AS n_negative,
       coalesce(sum(value), 0)::BIGINT AS total
FROM measure_cells JOIN written USING (row_id, measure)
WHERE reason IS DISTINCT FROM 'summary_row'
GROUP BY measure
