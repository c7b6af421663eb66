SELECT pickup_date, count(*) AS number_of_trips,
       count(*) FILTER (received_at::DATE = pickup_date) AS same_day,
       count(*) FILTER (received_at::DATE = pickup_date + 1) AS next_day,
       count(*) FILTER (received_at::DATE BETWEEN pickup_date + 2 AND pickup_date + 7) AS within_week,
       count(*) FILTER (received_at::DATE > pickup_date + 7) AS later,
       number_of_trips - same_day - next_day - within_week - later AS unknown,
       max(received_at) AS last_received
FROM cleaned
GROUP BY pickup_date
