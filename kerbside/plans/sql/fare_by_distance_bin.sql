SELECT distance_bin AS trip_distance, avg(fare_amount) AS average_total_fare,
       count(*) AS number_of_trips
FROM cleaned
GROUP BY distance_bin
