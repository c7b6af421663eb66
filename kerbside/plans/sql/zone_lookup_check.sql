SELECT cell AS h3_index_hex, count(*) AS listed_rows, count(zone || borough) AS complete_rows,
       count(DISTINCT (zone, borough)) FILTER (zone || borough IS NOT NULL) AS places,
       (SELECT count(*) FROM trips WHERE pickup_h3_index = cell)
           + (SELECT count(*) FROM trips WHERE dropoff_h3_index = cell) AS trip_ends
FROM listings
GROUP BY cell
HAVING listed_rows > 1 OR complete_rows = 0 OR cell IS NULL
