SELECT pickup_borough AS borough, count(*) AS number_of_trips,
       CASE WHEN count(DISTINCT trip_distance) > 1
            THEN regr_intercept(fare_amount, trip_distance) END AS base_fare,
       CASE WHEN count(DISTINCT trip_distance) > 1
            THEN regr_slope(fare_amount, trip_distance) END AS fare_per_mile,
       CASE WHEN count(DISTINCT trip_distance) > 1 AND count(DISTINCT fare_amount) > 1
            THEN regr_r2(fare_amount, trip_distance) END AS r_squared
FROM reportable
WHERE fare_amount > 0
GROUP BY pickup_borough
