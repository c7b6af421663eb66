SELECT pickup_zone, dropoff_zone, count(*) AS number_of_trips,
       quantile_cont(minutes, 0.5) AS median_minutes,
       quantile_cont(minutes, 0.9) AS slow_minutes
FROM (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes
    FROM reportable
)
WHERE minutes > 0
GROUP BY ALL
