SELECT pickup_zone, dropoff_zone, count(*) AS number_of_dropoffs FROM reportable GROUP BY ALL
