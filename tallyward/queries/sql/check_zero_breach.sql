-- uses: enriched_returns
SELECT count(*) AS n_rows,
       coalesce(sum(att_type1), 0)::BIGINT AS attendances,
       coalesce(array_to_string(list_sort(list(DISTINCT strftime(date, '%b %Y'))), ', '), '') AS months
FROM enriched_returns
WHERE suspect
