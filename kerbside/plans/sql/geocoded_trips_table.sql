SELECT pickup_zone, pickup_borough, dropoff_zone, fare_amount, trip_distance, dropoff_borough,
       tpep_pickup_datetime
FROM reportable
