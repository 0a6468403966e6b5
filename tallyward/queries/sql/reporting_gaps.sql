-- uses: panel_rows
WITH steps AS (
    SELECT org_code, date AS previous_date, lead(date) OVER (PARTITION BY org_code ORDER BY date) AS next_date
    FROM (SELECT DISTINCT org_code, date FROM panel_rows WHERE org_code <> '')
)
SELECT org_code, date, previous_date, next_date
FROM steps JOIN (SELECT DISTINCT date FROM panel_rows) ON date > previous_date AND date < next_date
