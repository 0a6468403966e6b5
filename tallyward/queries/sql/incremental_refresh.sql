-- uses: national_monthly, panel_rows
SELECT *
FROM national_monthly JOIN (
    SELECT date, count(*) FILTER (make_timestamp(epoch_us(received_at)) >= '2025-01-01') AS rows_added
    FROM panel_rows
    GROUP BY date
) USING (date)
