SELECT dropoff_zone AS zone, count(w.taxi_id) AS removed_dropoffs,
       count(*) - count(w.taxi_id) AS number_of_dropoffs,
       avg(fare_amount) FILTER (w.taxi_id IS NULL) AS average_total_fare,
       avg(trip_distance) FILTER (w.taxi_id IS NULL) AS average_trip_distance
FROM reportable t
LEFT JOIN (SELECT DISTINCT taxi_id FROM erasure_requests) w ON w.taxi_id = t.taxi_id
GROUP BY ALL
