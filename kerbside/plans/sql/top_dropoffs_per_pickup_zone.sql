SELECT pickup_zone, dropoff_zone, count(*) AS number_of_dropoffs,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, dropoff_zone)::INTEGER
           AS rank
FROM reportable
GROUP BY pickup_zone, dropoff_zone
QUALIFY rank <= 5
