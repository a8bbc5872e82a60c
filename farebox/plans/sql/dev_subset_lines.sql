SELECT line_id, line_no, line FROM fare_lines
WHERE file_name = (SELECT min(file_name) FROM fare_lines) AND line_no <= 1000
