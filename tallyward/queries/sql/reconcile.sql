-- uses: coverage_summary, national_headline, provider_sums
SELECT *, coalesce(isfinite(expected) AND abs(expected - actual)
                   <= CASE WHEN abs(expected) > 1e-6 THEN abs(expected) * 1e-6 ELSE 1e-6 END, false) AS passed
FROM (
    SELECT figure_id, report_id, metric, expected,
           CASE metric
               WHEN 'rows' THEN (SELECT n_rows FROM coverage_summary WHERE stage = 'stored')
               WHEN 'providers' THEN (SELECT providers FROM coverage_summary WHERE stage = 'stored')
               WHEN 'nat_4hr' THEN (SELECT mean_4hr FROM national_headline)
               WHEN 'ranked_orgs' THEN (SELECT count(*) FROM provider_sums)
               WHEN 'focus_4hr' THEN round(sum_tenths * 10 / months) / 100
               WHEN 'focus_rank' THEN rank
           END AS actual
    FROM quoted_figures LEFT JOIN provider_sums USING (org_code)
)
