SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS rows_before,
       count(e.taxi_id) AS rows_removed, count(*) - count(e.taxi_id) AS rows_after,
       count(DISTINCT t.taxi_id) FILTER (e.taxi_id IS NULL) AS taxis_after
FROM trips t
LEFT JOIN (SELECT DISTINCT taxi_id FROM erased_taxis) e ON e.taxi_id = t.taxi_id
GROUP BY ALL
