SELECT distance_bin AS trip_distance, avg(fare_amount) AS average_total_fare,
       count(*) AS number_of_trips, avg(fare_amount) / nullif(distance_bin, 0) AS price_per_mile
FROM cleaned
GROUP BY distance_bin
HAVING count(*) >= 3
