SELECT taxi_id, TRY_CAST(t.tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       trip_distance, fare_amount, pickup_h3_index, dropoff_h3_index
FROM text_time_trips t
WHERE regexp_full_match(t.tpep_pickup_datetime,
                        '\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):\d{2}:\d{2}(\.\d{1,6})?')
  AND TRY_CAST(t.tpep_pickup_datetime AS TIMESTAMP)
      BETWEEN TIMESTAMP '2015-01-15' AND TIMESTAMP '2015-02-15'
