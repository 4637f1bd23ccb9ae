-- Invalid landed lines with the first failed check.
WITH {{parsed_lines}}
SELECT seq, file_name, line, reason FROM parsed_lines WHERE reason IS NOT NULL
