WITH {fare_line_fields}
SELECT line_id, file_name, medallion, hack_license, vendor_id, pickup_datetime, payment_type,
       fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
FROM fare_line_trips
QUALIFY row_number() OVER (PARTITION BY medallion, hack_license, pickup_datetime ORDER BY arrived_at, line_id) = 1
