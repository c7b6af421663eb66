SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount, distance_bin, median_fare,
       CASE WHEN fare_amount > 2 * median_fare THEN 'high' ELSE 'low' END AS direction
FROM capped
JOIN (
    SELECT distance_bin, median(fare_amount) AS median_fare
    FROM capped GROUP BY distance_bin HAVING count(fare_amount) >= 3
) USING (distance_bin)
WHERE fare_amount > 2 * median_fare OR fare_amount < median_fare / 2
