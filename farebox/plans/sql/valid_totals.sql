WITH {total_line_fields}
SELECT line_id, hack_license, revenue FROM total_line_valid
