WITH revised AS (
    SELECT lower(hex(h3_index)) AS cell, zone FROM revised_cells
    WHERE zone IS NOT NULL AND borough IS NOT NULL
)
SELECT zone, count(*) FILTER (NOT is_revised) AS pickups_before,
       count(*) FILTER (is_revised) AS pickups_after
FROM (
    SELECT pickup_zone AS zone, false AS is_revised FROM reportable
    UNION ALL
    SELECT p.zone, true FROM capped
    JOIN revised p ON p.cell = pickup_h3_index
    JOIN revised d ON d.cell = dropoff_h3_index
)
GROUP BY zone
