SELECT hour_of_day, count(*) / (SELECT count(*) FROM span_dates) AS average_trips
FROM reportable
GROUP BY hour_of_day
