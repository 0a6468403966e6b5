-- uses: typed_returns
SELECT row_id, wait_4_12hr_dta, coalesce(wait_12hr_plus_dta, 0) AS wait_12hr_plus_dta FROM typed_returns
