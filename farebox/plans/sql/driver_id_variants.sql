WITH {counted_trips},
per_id AS (
    SELECT hack_license, count(*) AS trips, CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM counted_trips WHERE hack_license IS NOT NULL AND hack_license <> ''
    GROUP BY hack_license
),
keyed AS (
    SELECT upper(regexp_replace(
               translate(hack_license, chr(8203) || chr(8204) || chr(8205) || chr(8288) || chr(65279), ''),
               '^[ \t]+|[ \t]+$', '', 'g')) AS driver_key,
           hack_license, trips, revenue
    FROM per_id
),
counted_keys AS (
    SELECT *, count(*) OVER (PARTITION BY driver_key) AS spellings FROM keyed WHERE driver_key <> ''
)
SELECT * FROM counted_keys WHERE spellings > 1
