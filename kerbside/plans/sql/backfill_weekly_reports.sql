SELECT date_trunc('week', tpep_pickup_datetime)::DATE AS week_start, d.borough,
       count(*) AS number_of_dropoffs, avg(fare_amount) AS average_total_fare,
       avg(trip_distance) AS average_trip_distance
FROM retained
JOIN complete p ON p.cell = pickup_h3_index
JOIN complete d ON d.cell = dropoff_h3_index
WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND trip_distance <= 65
GROUP BY ALL
