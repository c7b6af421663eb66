SELECT pickup_date, hour_of_day, count(tpep_pickup_datetime) AS number_of_trips,
       (SELECT count(*) FROM span_dates)::INTEGER AS days_count
FROM (SELECT pickup_date, printf('%02d', unnest(range(24))) AS hour_of_day FROM span_dates)
LEFT JOIN reportable USING (pickup_date, hour_of_day)
GROUP BY pickup_date, hour_of_day
