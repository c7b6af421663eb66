SELECT e.taxi_id, times_listed, count(t.taxi_id) AS trips_held,
       count(*) FILTER (trip_distance > 0 AND tpep_pickup_datetime
                        BETWEEN TIMESTAMP '2015-01-15' AND TIMESTAMP '2015-02-15') AS trips_withheld,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM (SELECT taxi_id, count(*) AS times_listed FROM erased_taxis GROUP BY taxi_id) e
LEFT JOIN trips t ON t.taxi_id = e.taxi_id
WHERE e.taxi_id IS NOT NULL
GROUP BY ALL
