SELECT column_name, profile.* FROM (
    SELECT {'row_count': count(*),
            'null_count': count(*) - count(COLUMNS(*)),
            'distinct_count': count(DISTINCT COLUMNS(*))}
    FROM (SELECT taxi_id, tpep_pickup_datetime, trip_distance, fare_amount,
                 pickup_h3_index, dropoff_h3_index FROM trips)
) UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
