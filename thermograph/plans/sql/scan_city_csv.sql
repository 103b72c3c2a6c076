-- City landing lines as text.
SELECT file_name, line_no, line FROM city_lines
