-- uses: land_export_files, export_file_manifest
SELECT *
FROM land_export_files
WHERE file_name IN (SELECT file_name FROM export_file_manifest WHERE copy_of IS NULL)
