WITH suspect AS (
    SELECT distance_bin FROM cleaned
    WHERE distance_bin >= 1
    GROUP BY distance_bin
    HAVING count(*) >= 3 AND avg(fare_amount) / distance_bin < 2
)
SELECT min(distance_bin) AS first_suspect_bin, min(distance_bin) - 1 AS distance_cap,
       count(*) AS suspect_bins,
       (SELECT count(*) FROM cleaned
        WHERE trip_distance > (SELECT min(distance_bin) - 1 FROM suspect)) AS trips_over_cap
FROM suspect
