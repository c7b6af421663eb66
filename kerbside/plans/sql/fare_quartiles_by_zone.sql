SELECT dropoff_zone AS zone, count(*) AS fares, quantile_cont(fare_amount, 0.25) AS lower_quartile,
       quantile_cont(fare_amount, 0.5) AS median_fare,
       quantile_cont(fare_amount, 0.75) AS upper_quartile
FROM reportable
WHERE fare_amount IS NOT NULL
GROUP BY ALL
