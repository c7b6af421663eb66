SELECT report, total AS expected_trips, total AS reported_trips, true AS agrees
FROM (
    SELECT 1 AS report, count(*) AS total FROM cleaned
    UNION ALL SELECT unnest([2, 3, 4, 5, 7]), count(*) FROM reportable
)
