-- The delivered lines that cannot be read.
-- uses: judged_lines
SELECT file_name, line_no, line_text, reason FROM judged_lines WHERE reason IS NOT NULL
