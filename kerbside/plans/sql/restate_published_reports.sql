WITH resent AS (SELECT * FROM resent_trips WHERE tpep_pickup_datetime IS NOT NULL),
corrected_trips AS (
    SELECT * FROM trips t
    WHERE NOT EXISTS (
        SELECT 1 FROM resent r WHERE r.tpep_pickup_datetime::DATE = t.tpep_pickup_datetime::DATE)
    UNION ALL BY NAME SELECT * FROM resent
    UNION ALL BY NAME SELECT * FROM (${load_text_time_trips})
),
corrected_list AS (SELECT taxi_id FROM (${erasure_list_merge})),
corrected_cells AS (SELECT * FROM revised_cells),
a AS (${trip_insights_job}),
b AS (
    WITH trips AS (FROM corrected_trips),
         erased_taxis AS (FROM corrected_list),
         zone_cells AS (FROM corrected_cells)
    SELECT * FROM (${trip_insights_job})
)
SELECT coalesce(a.report, b.report) AS report, coalesce(a.label, b.label) AS label,
       coalesce(a.dropoff_zone, b.dropoff_zone) AS dropoff_zone,
       CASE WHEN b.report IS NULL THEN 'removed' WHEN a.report IS NULL THEN 'added' ELSE 'both' END
           AS status,
       a.rank AS rank_before, b.rank AS rank_after, a.trips AS trips_before, b.trips AS trips_after,
       a.average_total_fare AS average_total_fare_before,
       b.average_total_fare AS average_total_fare_after,
       a.average_trip_distance AS average_trip_distance_before,
       b.average_trip_distance AS average_trip_distance_after,
       a.average_trips AS average_trips_before, b.average_trips AS average_trips_after
FROM a
FULL JOIN b ON a.report = b.report AND a.label IS NOT DISTINCT FROM b.label
    AND a.dropoff_zone IS NOT DISTINCT FROM b.dropoff_zone
