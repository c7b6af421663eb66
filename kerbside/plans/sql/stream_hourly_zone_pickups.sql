SELECT pickup_zone AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       count(*) AS number_of_pickups,
       count(*) FILTER (received_at > date_trunc('hour', tpep_pickup_datetime) + INTERVAL 3 HOUR)
           AS late_pickups
FROM reportable
GROUP BY ALL
