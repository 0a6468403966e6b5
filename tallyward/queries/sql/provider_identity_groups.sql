-- uses: panel_rows
WITH RECURSIVE aliases AS (
    SELECT DISTINCT org_code, org_name FROM panel_rows WHERE org_code <> ''
), reachable (org_code, other) AS (
    SELECT org_code, org_code FROM aliases
    UNION
    SELECT r.org_code, b.org_code
    FROM reachable r
    JOIN aliases a ON a.org_code = r.other AND a.org_name <> ''
    JOIN aliases b ON b.org_name = a.org_name
)
SELECT org_code, min(other) AS group_code, count(*) AS group_size FROM reachable GROUP BY org_code
