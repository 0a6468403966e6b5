-- uses: typed_returns
SELECT row_id, org_code, parent_org, org_name FROM typed_returns
