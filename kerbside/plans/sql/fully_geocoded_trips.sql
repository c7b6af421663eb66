SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount, pickup_h3_index, dropoff_h3_index,
       p.zone AS pickup_zone, p.borough AS pickup_borough,
       d.zone AS dropoff_zone, d.borough AS dropoff_borough
FROM trips
JOIN complete p ON p.cell = pickup_h3_index
JOIN complete d ON d.cell = dropoff_h3_index
