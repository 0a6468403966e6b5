-- uses: national_monthly
SELECT date, wait_12hr_plus_dta, wait_12hr_plus_dta > 50000 AS is_high FROM national_monthly
