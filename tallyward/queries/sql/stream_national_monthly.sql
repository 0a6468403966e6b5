-- uses: national_monthly
SELECT * FROM national_monthly
