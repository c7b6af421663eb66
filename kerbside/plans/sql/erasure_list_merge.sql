SELECT taxi_id,
       CASE WHEN taxi_id IN (SELECT taxi_id FROM erased_taxis) THEN NULL ELSE min(file_name) END
           AS added_by,
       count(file_name) AS requests
FROM (SELECT taxi_id FROM erased_taxis UNION ALL BY NAME SELECT * FROM erasure_requests)
WHERE taxi_id IS NOT NULL
GROUP BY taxi_id
