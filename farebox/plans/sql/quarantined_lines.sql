WITH {fare_line_fields}
SELECT line_id, file_name, line_no, line, reason FROM fare_line_checked WHERE reason IS NOT NULL
