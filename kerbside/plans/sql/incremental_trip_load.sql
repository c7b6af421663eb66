SELECT pickup_date, pickup_zone AS zone, count(*) AS number_of_pickups,
       avg(fare_amount) AS average_total_fare, max(received_at) AS last_received
FROM reportable
GROUP BY ALL
