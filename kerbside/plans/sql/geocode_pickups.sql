SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount, pickup_h3_index, dropoff_h3_index,
       zone AS pickup_zone, borough AS pickup_borough
FROM trips
LEFT JOIN listings ON cell = pickup_h3_index
