SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount, pickup_h3_index, dropoff_h3_index
FROM trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15' AND TIMESTAMP '2015-02-15'
