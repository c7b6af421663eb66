SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount, pickup_h3_index, dropoff_h3_index,
       zone AS dropoff_zone, borough AS dropoff_borough
FROM trips
LEFT JOIN listings ON cell = dropoff_h3_index
