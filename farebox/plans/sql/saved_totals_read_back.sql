WITH {total_line_fields}
SELECT hack_license, revenue FROM total_line_parsed
