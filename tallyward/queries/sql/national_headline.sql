-- uses: national_monthly
SELECT count(*) AS months,
       round(sum(total_attendances) / count(*))::BIGINT AS mean_attendances,
       round(sum(round(national_4hr_pct * 100)) / count(national_4hr_pct)) / 100 AS mean_4hr,
       round(sum(950 - round(national_4hr_pct * 10)) / count(national_4hr_pct)) / 10 AS gap_from_target
FROM national_monthly
