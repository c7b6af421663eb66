SELECT min(pickup_date) AS first_date, max(pickup_date) AS last_date,
       nullif(count(*), 0)::INTEGER AS days_count
FROM span_dates
