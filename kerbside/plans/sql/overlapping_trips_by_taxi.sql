WITH fares AS (
    SELECT DISTINCT taxi_id, tpep_pickup_datetime AS hired, tpep_dropoff_datetime AS freed,
                    pickup_h3_index, dropoff_h3_index
    FROM capped
),
checked AS (
    SELECT taxi_id, hired < lag(freed) OVER in_order AS is_early
    FROM fares
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY taxi_id ORDER BY hired, freed, pickup_h3_index, dropoff_h3_index)
)
SELECT taxi_id, count(*) AS number_of_trips, count(*) FILTER (is_early) AS overlapping_trips,
       overlapping_trips / number_of_trips AS overlap_share
FROM checked
GROUP BY taxi_id
HAVING overlapping_trips > 0
