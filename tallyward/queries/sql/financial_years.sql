-- uses: panel_rows
SELECT DISTINCT date, year(date - INTERVAL 3 MONTH) AS start_year,
       start_year || '-' || strftime(date + INTERVAL 9 MONTH, '%y') AS financial_year
FROM panel_rows
