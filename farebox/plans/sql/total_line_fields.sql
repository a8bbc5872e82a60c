-- Every saved total line with its key, its revenue and its first reject
-- reason.  Used as a common table expression.
total_line_split AS (
    SELECT line_id, file_name, line_no, line, string_split(line, chr(9)) AS f FROM total_lines
),
total_line_parsed AS (
    SELECT line_id, file_name, line_no, line, f,
           f[1] AS hack_license,
           CASE WHEN regexp_matches(trim(f[2], ' ' || chr(9)),
                                    '\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z')
                THEN try_cast(trim(f[2], ' ' || chr(9)) AS DOUBLE) END AS revenue
    FROM total_line_split
),
total_line_checked AS (
    SELECT *,
           CASE WHEN hack_license = '' THEN 'empty_id'
                WHEN len(f) < 2 THEN 'missing_revenue'
                WHEN revenue IS NULL THEN 'bad_revenue'
                WHEN isnan(revenue) THEN 'nan_revenue'
           END AS reason
    FROM total_line_parsed
),
total_line_valid AS (
    SELECT * FROM total_line_checked WHERE reason IS NULL
)
