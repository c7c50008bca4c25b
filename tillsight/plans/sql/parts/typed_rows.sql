-- uses: all_raw_rows
SELECT * EXCLUDE (file_name) FROM all_raw_rows WHERE file_name IS NULL
