SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount, pickup_h3_index, dropoff_h3_index,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_pickup_datetime
                 NOT BETWEEN TIMESTAMP '2015-01-15' AND TIMESTAMP '2015-02-15' THEN 'time_range'
            WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'no_distance'
            WHEN trip_distance > 65 THEN 'over_cap'
            WHEN p.cell IS NULL THEN 'pickup_cell'
            WHEN d.cell IS NULL THEN 'dropoff_cell' END AS reason
FROM retained
LEFT JOIN (SELECT DISTINCT cell FROM complete) p ON p.cell = pickup_h3_index
LEFT JOIN (SELECT DISTINCT cell FROM complete) d ON d.cell = dropoff_h3_index
WHERE reason IS NOT NULL
