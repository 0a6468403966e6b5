-- uses: typed_returns
SELECT day, count(*) AS rows_loaded,
       count(*) FILTER (reason = 'summary_row') AS summary_rows,
       count(*) FILTER (reason = 'undated') AS undated,
       count(*) FILTER (reason = 'rate_above_100') AS above_100,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason IS NULL AND day >= date + INTERVAL 2 MONTH) AS late_rows
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day FROM typed_returns)
GROUP BY day
