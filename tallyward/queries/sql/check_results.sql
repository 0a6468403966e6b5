-- uses: enriched_returns
-- Every return with the outcome of every preparation check.
SELECT *, unnest([
    {position: 1, check_name: 'missing_total_attendances', met: total_attendances IS NULL},
    {position: 2, check_name: 'missing_total_over4hr', met: total_over4hr IS NULL},
    {position: 3, check_name: 'missing_type1_4hr_pct', met: type1_4hr_pct IS NULL},
    {position: 4, check_name: 'missing_total_emerg_adm', met: total_emerg_adm IS NULL},
    {position: 5, check_name: 'negative_total_attendances', met: total_attendances < 0},
    {position: 6, check_name: 'negative_total_over4hr', met: total_over4hr < 0},
    {position: 7, check_name: 'negative_total_emerg_adm', met: total_emerg_adm < 0},
    {position: 8, check_name: 'breaches_exceed', met: over4hr_type1 > att_type1},
    {position: 9, check_name: 'low_rate', met: type1_4hr_pct < 50 AND att_type1 > 500},
    {position: 10, check_name: 'high_rate', met: type1_4hr_pct > 100},
    {position: 11, check_name: 'zero_activity', met: total_attendances = 0},
    {position: 12, check_name: 'zero_breach', met: suspect}
], recursive := true)
FROM enriched_returns
