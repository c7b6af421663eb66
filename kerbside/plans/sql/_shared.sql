WITH retained AS (
    SELECT * FROM trips t
    WHERE NOT EXISTS (SELECT 1 FROM erased_taxis e WHERE e.taxi_id = t.taxi_id)
),
cleaned AS (
    SELECT *,
           TRY_CAST(round(trip_distance) AS INTEGER) AS distance_bin,
           tpep_pickup_datetime::DATE AS pickup_date,
           strftime(tpep_pickup_datetime, '%H') AS hour_of_day
    FROM retained
    WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15' AND TIMESTAMP '2015-02-15'
      AND trip_distance > 0
),
capped AS (SELECT * FROM cleaned WHERE trip_distance <= 65),
listings AS (SELECT lower(hex(h3_index)) AS cell, zone, borough FROM zone_cells),
complete AS (SELECT * FROM listings WHERE zone IS NOT NULL AND borough IS NOT NULL),
cell_zones AS (SELECT cell, min(zone) AS zone FROM listings WHERE zone IS NOT NULL GROUP BY cell),
reportable AS (
    SELECT t.*, p.zone AS pickup_zone, p.borough AS pickup_borough,
           d.zone AS dropoff_zone, d.borough AS dropoff_borough
    FROM capped t
    JOIN complete p ON p.cell = t.pickup_h3_index
    JOIN complete d ON d.cell = t.dropoff_h3_index
),
span_dates AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM reportable
),
erasure_requests AS (
    SELECT file_name,
           CASE WHEN regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+|"[+-]?[0-9]+"')
                THEN TRY_CAST(trim(split_part(line, ',', 1), '"') AS BIGINT) END AS taxi_id
    FROM erasure_file_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line, ' ') <> ''
),
zone_line_fields AS (
    SELECT file_name, line_no,
           [nullif(CASE WHEN field LIKE '"%"'
                        THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM zone_file_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line, ' ') <> ''
),
zone_lines AS (
    SELECT file_name, line_no, fields[2] AS zone, fields[3] AS borough,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
                THEN TRY_CAST(fields[1] AS BIGINT) END AS h3_index
    FROM zone_line_fields
),
revisions AS (
    SELECT h3_index, zone, borough FROM zone_lines
    WHERE h3_index IS NOT NULL AND zone IS NOT NULL AND borough IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY h3_index ORDER BY file_name DESC, line_no DESC) = 1
),
revised_cells AS (
    SELECT h3_index, zone, borough, 'kept' AS status FROM zone_cells z
    WHERE NOT EXISTS (SELECT 1 FROM revisions r WHERE r.h3_index = z.h3_index)
    UNION ALL
    SELECT *, CASE WHEN h3_index IN (SELECT h3_index FROM zone_cells) THEN 'replaced' ELSE 'added' END
    FROM revisions
)
