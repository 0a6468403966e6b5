SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name) AS original
FROM return_files
WHERE file_name LIKE '%.csv' AND content <> ''
QUALIFY file_name <> original
