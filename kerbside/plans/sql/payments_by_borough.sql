SELECT pickup_borough AS borough,
       CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no charge'
                         WHEN 4 THEN 'disputed' ELSE 'unknown' END AS payment_method,
       count(*) AS number_of_trips, sum(total_amount) AS takings,
       sum(tip_amount) FILTER (fare_amount > 0)
           / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_of_trips
FROM reportable
GROUP BY pickup_borough, payment_method
