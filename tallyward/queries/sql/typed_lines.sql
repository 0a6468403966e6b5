-- Every line of the returns and the revision feed, typed and with its metrics. No line is dropped.
WITH lines AS (
    SELECT 'return' AS origin, * FROM monthly_returns
    UNION ALL BY NAME
    SELECT 'revision' AS origin, * FROM return_revisions
), stripped AS (
    SELECT origin, row_id, revision_id, source_file, received_at, submitted_at, period,
           org_code AS raw_code,
           try_strptime(regexp_extract(period, '^[^-]*-([A-Za-z]+-[0-9]{4})', 1), '%B-%Y')::DATE AS date,
           regexp_replace(COLUMNS('^(org|parent|att|over4hr|wait|emerg)_'),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM lines
), numbers AS (
    SELECT origin, row_id, revision_id, source_file, received_at, submitted_at, period, raw_code, date,
           upper(COLUMNS('^(org|parent)_')),
           CASE WHEN regexp_full_match(COLUMNS('^(att|over4hr|wait|emerg)_.*'),
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND TRY_CAST(COLUMNS('^(att|over4hr|wait|emerg)_.*') AS DOUBLE) % 1 = 0
                THEN TRY_CAST(COLUMNS('^(att|over4hr|wait|emerg)_.*') AS BIGINT) END AS "\0"
    FROM stripped
), metrics AS (
    SELECT *,
           coalesce(att_type1, 0) + coalesce(att_type2, 0) + coalesce(att_other, 0) AS total_attendances,
           coalesce(over4hr_type1, 0) + coalesce(over4hr_type2, 0) + coalesce(over4hr_other, 0) AS total_over4hr,
           CASE WHEN att_type1 > 0
                THEN round_even((att_type1 - over4hr_type1) / att_type1 * 100 * 10, 0) / 10 END AS type1_4hr_pct,
           coalesce(emerg_adm_type1, 0) + coalesce(emerg_adm_type2, 0)
               + coalesce(emerg_adm_other, 0) + coalesce(emerg_adm_other2, 0) AS total_emerg_adm
    FROM numbers
)
SELECT *,
       round(type1_4hr_pct * 10)::BIGINT AS tenths,
       CASE WHEN upper(raw_code) = 'TOTAL' THEN 'summary_row'
            WHEN date IS NULL THEN 'undated'
            WHEN type1_4hr_pct > 100 THEN 'rate_above_100' END AS reason
FROM metrics
