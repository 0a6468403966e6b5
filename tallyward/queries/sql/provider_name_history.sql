-- uses: panel_rows
WITH monthly AS (
    SELECT org_code, date, first(org_name ORDER BY row_id) AS name,
           name IS DISTINCT FROM lag(name) OVER (PARTITION BY org_code ORDER BY date) AS opens
    FROM panel_rows
    WHERE org_code <> '' AND org_name IS NOT NULL
    GROUP BY org_code, date
)
SELECT org_code, min(date) AS valid_from, lead(min(date)) OVER (PARTITION BY org_code ORDER BY run) AS valid_to,
       name AS org_name, count(*) AS months
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY org_code ORDER BY date) AS run FROM monthly)
GROUP BY org_code, run, name
