SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount, pickup_h3_index, dropoff_h3_index
FROM cleaned
