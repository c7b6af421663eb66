WITH ends AS (
    SELECT pickup_h3_index AS cell, true AS is_pickup FROM capped
    UNION ALL SELECT dropoff_h3_index, false FROM capped
)
SELECT cell,
       CASE WHEN cell IS NULL THEN 'missing'
            WHEN cell IN (SELECT cell FROM listings) THEN 'incomplete'
            WHEN lower(trim(cell, ' ')) IN (SELECT cell FROM listings) THEN 'misspelt'
            ELSE 'unlisted' END AS cause,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
FROM ends e
WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.cell = e.cell)
GROUP BY cell
