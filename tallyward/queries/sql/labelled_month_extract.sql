-- uses: national_monthly
SELECT * REPLACE (strftime(n.date, '%b %Y') AS date), row_number() OVER (ORDER BY n.date) AS sort_order
FROM national_monthly n
