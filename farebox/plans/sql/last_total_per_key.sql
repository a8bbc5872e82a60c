WITH {total_line_fields}
SELECT hack_license, arg_max_null(revenue, line_id) AS revenue FROM total_line_parsed GROUP BY hack_license
