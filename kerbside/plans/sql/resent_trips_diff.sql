SELECT * EXCLUDE (side),
       count(*) FILTER (side = 'first') AS first_copies,
       count(*) FILTER (side = 'resent') AS resent_copies
FROM (
    SELECT *, 'first' AS side FROM trips
    UNION ALL BY NAME
    SELECT *, 'resent' AS side FROM resent_trips
)
WHERE tpep_pickup_datetime::DATE IN (SELECT tpep_pickup_datetime::DATE FROM resent_trips)
GROUP BY ALL
HAVING first_copies <> resent_copies
