WITH RECURSIVE {counted_trips},
pairs AS (
    SELECT medallion, hack_license, count(*) AS trips, sum(total_amount) AS amount
    FROM counted_trips WHERE hack_license <> '' AND medallion <> ''
    GROUP BY medallion, hack_license HAVING count(*) >= 10
),
reached(medallion, other) AS (
    SELECT DISTINCT medallion, medallion FROM pairs
    UNION
    SELECT r.medallion, q.medallion
    FROM reached r JOIN pairs p ON p.medallion = r.other JOIN pairs q ON q.hack_license = p.hack_license
),
grouped AS (SELECT medallion, min(other) AS group_id FROM reached GROUP BY medallion)
SELECT group_id, count(DISTINCT hack_license) AS drivers, count(DISTINCT medallion) AS vehicles,
       CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(amount) AS DOUBLE) AS revenue
FROM pairs JOIN grouped USING (medallion) GROUP BY group_id
