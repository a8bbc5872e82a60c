-- Every fare line with its cleaned text, its fields, its first reject reason
-- and the eleven typed fields.  Used as a common table expression.
fare_line_clean AS (
    SELECT line_id, file_name, line_no, arrived_at, line,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r\z', '') AS c
    FROM fare_lines
),
fare_line_split AS (
    SELECT *, string_split(c, ',') AS f FROM fare_line_clean
),
fare_line_typed AS (
    SELECT line_id, file_name, line_no, arrived_at, line, c, f,
           coalesce(f[1] = 'medallion', false) AS is_header,
           f[1] AS medallion,
           f[2] AS hack_license,
           f[3] AS vendor_id,
           CASE WHEN regexp_matches(f[4], '\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z')
                THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
           f[5] AS payment_type,
           CASE WHEN regexp_matches(trim(f[6], ' ' || chr(9)), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z')
                THEN try_cast(trim(f[6], ' ' || chr(9)) AS DECIMAL(18,2)) END AS fare_amount,
           CASE WHEN regexp_matches(trim(f[7], ' ' || chr(9)), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z')
                THEN try_cast(trim(f[7], ' ' || chr(9)) AS DECIMAL(18,2)) END AS surcharge,
           CASE WHEN regexp_matches(trim(f[8], ' ' || chr(9)), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z')
                THEN try_cast(trim(f[8], ' ' || chr(9)) AS DECIMAL(18,2)) END AS mta_tax,
           CASE WHEN regexp_matches(trim(f[9], ' ' || chr(9)), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z')
                THEN try_cast(trim(f[9], ' ' || chr(9)) AS DECIMAL(18,2)) END AS tip_amount,
           CASE WHEN regexp_matches(trim(f[10], ' ' || chr(9)), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z')
                THEN try_cast(trim(f[10], ' ' || chr(9)) AS DECIMAL(18,2)) END AS tolls_amount,
           CASE WHEN regexp_matches(trim(f[11], ' ' || chr(9)), '\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z')
                THEN try_cast(trim(f[11], ' ' || chr(9)) AS DECIMAL(18,2)) END AS total_amount
    FROM fare_line_split
),
fare_line_checked AS (
    SELECT *,
           CASE WHEN is_header THEN 'header'
                WHEN c = '' THEN 'blank'
                WHEN len(f) < 11 THEN 'short'
                WHEN pickup_datetime IS NULL THEN 'bad_pickup'
                WHEN total_amount IS NULL THEN 'bad_total'
           END AS reason
    FROM fare_line_typed
),
fare_line_trips AS (
    SELECT * FROM fare_line_checked WHERE reason IS NULL
)
