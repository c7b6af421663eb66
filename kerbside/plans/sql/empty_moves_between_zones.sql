WITH fares AS (
    SELECT DISTINCT taxi_id, tpep_pickup_datetime AS hired, tpep_dropoff_datetime AS freed,
                    pickup_h3_index, dropoff_h3_index
    FROM capped
),
consecutive AS (
    SELECT lag(dropoff_h3_index) OVER in_order AS from_cell, pickup_h3_index AS to_cell,
           (epoch_us(hired) - epoch_us(lag(freed) OVER in_order)) / 60e6 AS idle_minutes
    FROM fares
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY taxi_id ORDER BY hired, freed, pickup_h3_index, dropoff_h3_index)
)
SELECT a.zone AS from_zone, b.zone AS to_zone, count(*) AS moves,
       avg(idle_minutes) AS average_idle_minutes
FROM consecutive
JOIN cell_zones a ON a.cell = from_cell
JOIN cell_zones b ON b.cell = to_cell
WHERE idle_minutes BETWEEN 0 AND 60
GROUP BY ALL
