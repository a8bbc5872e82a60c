SELECT medallion, hack_license, vendor_id, pickup_datetime, payment_type,
       fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
FROM trip_fares
