WITH resent AS ((SELECT * FROM trips LIMIT 0) UNION ALL BY NAME SELECT * FROM resent_trips),
tagged AS (
    SELECT *, 'first' AS tag FROM trips
    UNION ALL SELECT *, 'resent' FROM resent
    UNION ALL SELECT *, 'only first' FROM (FROM trips EXCEPT ALL FROM resent)
    UNION ALL SELECT *, 'only resent' FROM (FROM resent EXCEPT ALL FROM trips)
)
SELECT tpep_pickup_datetime::DATE AS pickup_date,
       count(*) FILTER (tag = 'first') AS first_rows,
       count(*) FILTER (tag = 'resent') AS resent_rows,
       count(*) FILTER (tag = 'only first') AS only_first,
       count(*) FILTER (tag = 'only resent') AS only_resent,
       only_first + only_resent = 0 AS is_equal
FROM tagged
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY pickup_date
HAVING resent_rows > 0
