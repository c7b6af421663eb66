SELECT pickup_zone AS zone, hour_of_day,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, hour_of_day)::INTEGER
           AS rank,
       count(*) AS number_of_pickups, count(*) / (SELECT count(*) FROM span_dates) AS average_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS share_of_zone
FROM reportable
GROUP BY pickup_zone, hour_of_day
QUALIFY rank <= 3
