WITH resent AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, 'resent' AS delivery, taxi_id, fare_amount
    FROM resent_trips
    WHERE tpep_pickup_datetime IS NOT NULL
),
stored AS (
    SELECT * FROM resent
    UNION ALL
    SELECT tpep_pickup_datetime::DATE, 'first', taxi_id, fare_amount FROM trips
    WHERE NOT EXISTS (SELECT 1 FROM resent WHERE pickup_date = tpep_pickup_datetime::DATE)
)
SELECT pickup_date, delivery, count(*) AS number_of_trips, sum(fare_amount) AS fare_total
FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM erased_taxis e WHERE e.taxi_id = s.taxi_id)
GROUP BY ALL
