WITH repaired AS (
    SELECT DISTINCT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount,
           lower(trim(pickup_h3_index, ' ')) AS cell,
           lower(trim(dropoff_h3_index, ' ')) AS dropoff_cell
    FROM capped
),
pickups AS (
    SELECT pickup_zone AS zone, true AS is_reported FROM reportable
    UNION ALL
    SELECT zone, false
    FROM repaired JOIN (SELECT cell, min(zone) AS zone FROM complete GROUP BY cell) USING (cell)
    WHERE dropoff_cell IN (SELECT cell FROM complete)
)
SELECT zone, count(*) FILTER (is_reported) AS reported_pickups,
       count(*) FILTER (NOT is_reported) AS corrected_pickups,
       reported_pickups - corrected_pickups AS overcount
FROM pickups GROUP BY zone
