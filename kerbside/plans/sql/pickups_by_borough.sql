SELECT pickup_borough AS zone, count(*) AS number_of_pickups FROM reportable GROUP BY ALL
