-- Text lines that do not start with the poison prefix.
SELECT seq, line FROM text_lines WHERE NOT starts_with(line, 'mkl')
