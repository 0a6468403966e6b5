-- uses: clean_panel
SELECT * REPLACE (
    nullif(org_code, '') AS org_code, nullif(parent_org, '') AS parent_org, nullif(org_name, '') AS org_name
)
FROM clean_panel
