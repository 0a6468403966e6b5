-- uses: typed_returns
SELECT * REPLACE (coalesce(wait_12hr_plus_dta, 0) AS wait_12hr_plus_dta),
       coalesce(att_type1 > 500 AND over4hr_type1 = 0, false) AS suspect
FROM typed_returns
WHERE reason IS NULL OR reason = 'rate_above_100'
