-- uses: export_lines
SELECT file_name, line_no, line_text, reason FROM export_lines WHERE reason IS NOT NULL
