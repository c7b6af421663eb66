WITH every_day AS (
    SELECT pickup_zone, unnest((SELECT list(pickup_date) FROM span_dates)) AS pickup_date
    FROM (SELECT DISTINCT pickup_zone FROM reportable)
),
daily AS (
    SELECT pickup_zone AS zone, pickup_date, count(trip_distance) AS number_of_pickups
    FROM every_day LEFT JOIN reportable USING (pickup_zone, pickup_date)
    GROUP BY ALL
)
SELECT *,
       (SELECT avg(b.number_of_pickups) FROM daily b
        WHERE b.zone = a.zone AND a.pickup_date - b.pickup_date BETWEEN 0 AND 6) AS average_7_days,
       (SELECT a.number_of_pickups - b.number_of_pickups FROM daily b
        WHERE b.zone = a.zone AND a.pickup_date - b.pickup_date = 7) AS change_from_last_week
FROM daily a
