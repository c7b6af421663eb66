SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount, pickup_h3_index, dropoff_h3_index,
       count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM trips
GROUP BY ALL
HAVING count(*) > 1
