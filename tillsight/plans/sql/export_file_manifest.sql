-- uses: land_export_files, export_rejects
SELECT
    file_name,
    strlen(content) AS size_bytes,
    (SELECT count(*) FROM land_export_files WHERE file_name = files.file_name) AS landed_lines,
    (SELECT count(*) FROM export_rejects WHERE file_name = files.file_name) AS rejected_lines,
    nullif(first_value(file_name) OVER deliveries, file_name) AS copy_of
FROM export_files AS files
WINDOW deliveries AS (PARTITION BY content ORDER BY landed_at, file_name)
