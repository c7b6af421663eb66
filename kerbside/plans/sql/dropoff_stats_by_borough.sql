SELECT dropoff_borough AS borough, count(*) AS number_of_dropoffs,
       avg(fare_amount) AS average_total_fare, avg(trip_distance) AS average_trip_distance
FROM reportable
GROUP BY ALL
