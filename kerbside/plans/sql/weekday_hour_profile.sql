SELECT pickup_borough AS borough, weekday, hour_of_day, days_count,
       count(*) / days_count AS average_trips
FROM reportable
JOIN (
    SELECT isodow(pickup_date)::INTEGER AS weekday, count(*)::INTEGER AS days_count
    FROM span_dates GROUP BY ALL
) ON weekday = isodow(pickup_date)
GROUP BY pickup_borough, weekday, hour_of_day, days_count
