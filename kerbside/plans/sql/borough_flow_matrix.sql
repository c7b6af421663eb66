WITH boroughs AS (
    SELECT pickup_borough AS name FROM reportable UNION SELECT dropoff_borough FROM reportable
),
matrix AS (
    SELECT name AS pickup_borough, unnest(list(name) OVER ()) AS dropoff_borough FROM boroughs
)
SELECT pickup_borough, dropoff_borough, count(trip_distance) AS number_of_trips,
       count(trip_distance) / nullif(sum(count(trip_distance)) OVER (PARTITION BY pickup_borough), 0)
           AS share_of_pickups,
       avg(fare_amount) AS average_total_fare
FROM matrix
LEFT JOIN reportable USING (pickup_borough, dropoff_borough)
GROUP BY pickup_borough, dropoff_borough
