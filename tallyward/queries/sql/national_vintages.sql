-- uses: panel_rows
SELECT date, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS as_of, count(*) AS new_rows,
       (sum(sum(total_attendances)) OVER so_far)::BIGINT AS total_attendances,
       (sum(sum(wait_12hr_plus_dta)) OVER so_far)::BIGINT AS wait_12hr_plus_dta,
       round_even((sum(sum(att_type1)) OVER so_far - coalesce(sum(sum(over4hr_type1)) OVER so_far, 0))
                  / nullif(sum(sum(att_type1)) OVER so_far, 0) * 100 * 10, 0) / 10 AS national_4hr_pct
FROM panel_rows
GROUP BY date, as_of
WINDOW so_far AS (PARTITION BY date ORDER BY as_of)
