WITH rides AS (
    SELECT pickup_borough AS borough, tpep_pickup_datetime AS since, tpep_dropoff_datetime AS until
    FROM reportable WHERE until > since
),
hours AS (
    SELECT borough, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end
    FROM (SELECT DISTINCT borough FROM rides),
         range(TIMESTAMP '2015-01-15', TIMESTAMP '2015-02-15', INTERVAL 1 HOUR) AS grid(hour_start)
),
clipped AS (
    SELECT borough, hour_start, greatest(since, hour_start) AS since, least(until, hour_end) AS until
    FROM hours JOIN rides USING (borough)
    WHERE since < hour_end AND until > hour_start
),
counts AS (
    SELECT *, sum(step) OVER (PARTITION BY borough, hour_start ORDER BY time) AS under_way
    FROM (SELECT borough, hour_start, unnest([since, until]) AS time, unnest([1, -1]) AS step
          FROM clipped)
)
SELECT borough, hour_start, coalesce(max(under_way), 0)::BIGINT AS peak_trips,
       coalesce(sum(-step * epoch_us(time)), 0) / 3600e6 AS occupied_hours
FROM hours LEFT JOIN counts USING (borough, hour_start)
GROUP BY ALL
