WITH gaps AS (
    SELECT *, tpep_pickup_datetime > lag(tpep_pickup_datetime)
                  OVER (PARTITION BY taxi_id ORDER BY tpep_pickup_datetime) + INTERVAL 3 HOUR AS opens
    FROM capped
    WHERE taxi_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY taxi_id ORDER BY tpep_pickup_datetime) AS shift
    FROM gaps
)
SELECT taxi_id, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       count(*) AS number_of_trips, sum(trip_distance) AS distance_total,
       sum(fare_amount) AS fare_total
FROM numbered
GROUP BY taxi_id, shift
