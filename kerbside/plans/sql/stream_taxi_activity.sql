SELECT taxi_id, count(*) AS number_of_trips, count(DISTINCT pickup_date)::INTEGER AS active_days,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       first(dropoff_h3_index ORDER BY tpep_pickup_datetime DESC, dropoff_h3_index DESC NULLS LAST)
           AS last_dropoff_cell
FROM capped
WHERE taxi_id IS NOT NULL
GROUP BY taxi_id
