SELECT ['zone', 'borough', NULL, 'city'][grouping(dropoff_borough, dropoff_zone) + 1] AS level,
       dropoff_borough AS borough, dropoff_zone AS zone, count(*) AS number_of_dropoffs,
       avg(fare_amount) AS average_total_fare, avg(trip_distance) AS average_trip_distance,
       count(*) / CASE WHEN grouping(dropoff_zone) = 0 THEN max(in_borough) ELSE max(in_city) END
           AS share_of_parent
FROM (
    SELECT *, count(*) OVER (PARTITION BY dropoff_borough) AS in_borough, count(*) OVER () AS in_city
    FROM reportable
)
GROUP BY ROLLUP (dropoff_borough, dropoff_zone)
HAVING count(*) > 0
