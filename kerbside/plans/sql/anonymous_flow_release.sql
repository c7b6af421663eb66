WITH by_hour AS (
    SELECT *, count(DISTINCT taxi_id)
        OVER (PARTITION BY pickup_zone, dropoff_zone, pickup_date, hour_of_day) >= 5 AS in_first
    FROM reportable
),
by_date AS (
    SELECT *, count(DISTINCT taxi_id)
        OVER (PARTITION BY pickup_zone, dropoff_zone, pickup_date) >= 5 AS in_second
    FROM by_hour WHERE NOT in_first
),
by_borough AS (
    SELECT *, count(DISTINCT taxi_id)
        OVER (PARTITION BY pickup_borough, dropoff_borough, pickup_date) >= 5 AS in_third
    FROM by_date WHERE NOT in_second
)
SELECT level, pickup_place, dropoff_place, period_start, count(*) AS number_of_trips,
       avg(fare) AS average_total_fare
FROM (
    SELECT 1, pickup_zone, dropoff_zone, date_trunc('hour', tpep_pickup_datetime), fare_amount
    FROM by_hour WHERE in_first
    UNION ALL
    SELECT 2, pickup_zone, dropoff_zone, pickup_date, fare_amount FROM by_date WHERE in_second
    UNION ALL
    SELECT 3, pickup_borough, dropoff_borough, pickup_date, fare_amount FROM by_borough WHERE in_third
) AS released(level, pickup_place, dropoff_place, period_start, fare)
GROUP BY ALL
