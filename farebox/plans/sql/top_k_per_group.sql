WITH {total_line_fields},
ranked AS (
    SELECT file_name,
           CAST(row_number() OVER (PARTITION BY file_name ORDER BY revenue DESC, hack_license ASC) AS INTEGER) AS rank,
           hack_license, revenue
    FROM total_line_valid
)
SELECT file_name, rank, hack_license, revenue FROM ranked WHERE rank <= 5
