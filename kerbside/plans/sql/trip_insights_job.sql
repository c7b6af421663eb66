SELECT report, label, dropoff_zone, rank, trips, average_total_fare, average_trip_distance,
       average_trips
FROM (
    SELECT 1 AS report, distance_bin::VARCHAR AS label, count(*) AS trips,
           avg(fare_amount) AS average_total_fare
    FROM cleaned GROUP BY distance_bin
    UNION ALL BY NAME
    SELECT 2 AS report, pickup_zone AS label, count(*) AS trips FROM reportable GROUP BY label
    UNION ALL BY NAME
    SELECT 3 AS report, pickup_borough AS label, count(*) AS trips FROM reportable GROUP BY label
    UNION ALL BY NAME
    SELECT 4 AS report, dropoff_zone AS label, count(*) AS trips,
           avg(fare_amount) AS average_total_fare, avg(trip_distance) AS average_trip_distance
    FROM reportable GROUP BY label
    UNION ALL BY NAME
    SELECT 5 AS report, dropoff_borough AS label, count(*) AS trips,
           avg(fare_amount) AS average_total_fare, avg(trip_distance) AS average_trip_distance
    FROM reportable GROUP BY label
    UNION ALL BY NAME
    SELECT 6 AS report, pickup_zone AS label, dropoff_zone, count(*) AS trips,
           row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, dropoff_zone)::INTEGER
               AS rank
    FROM reportable GROUP BY pickup_zone, dropoff_zone QUALIFY rank <= 5
    UNION ALL BY NAME
    SELECT 7 AS report, hour_of_day AS label,
           count(*) / (SELECT count(*) FROM span_dates) AS average_trips
    FROM reportable GROUP BY label
)
