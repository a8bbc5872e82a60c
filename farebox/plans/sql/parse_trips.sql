WITH {fare_line_fields}
SELECT line_id, medallion, hack_license, vendor_id, pickup_datetime, payment_type,
       fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
FROM fare_line_checked WHERE NOT is_header
