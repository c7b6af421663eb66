WITH in_range AS (
    SELECT * FROM trips
    WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15' AND TIMESTAMP '2015-02-15'
),
stages (stage_no, stage, rows_left) AS (
    SELECT 1, 'read', count(*) FROM trips
    UNION ALL SELECT 2, 'in_range', count(*) FROM in_range
    UNION ALL SELECT 3, 'positive_distance', count(*) FROM in_range WHERE trip_distance > 0
    UNION ALL SELECT 4, 'not_erased', count(*) FROM cleaned
    UNION ALL SELECT 5, 'within_cap', count(*) FROM capped
    UNION ALL SELECT 6, 'zones_attached', count(*) FROM capped
              LEFT JOIN listings p ON p.cell = pickup_h3_index
              LEFT JOIN listings d ON d.cell = dropoff_h3_index
    UNION ALL SELECT 7, 'geocoded', count(*) FROM reportable
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed
FROM stages
