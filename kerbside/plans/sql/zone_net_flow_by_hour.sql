SELECT zone, hour_of_day, coalesce(p.n, 0) AS number_of_pickups,
       coalesce(d.n, 0) AS number_of_dropoffs, coalesce(d.n, 0) - coalesce(p.n, 0) AS net_inflow
FROM (SELECT pickup_zone AS zone, hour_of_day, count(*) AS n FROM reportable GROUP BY ALL) p
FULL JOIN (SELECT dropoff_zone AS zone, hour_of_day, count(*) AS n FROM reportable GROUP BY ALL) d
USING (zone, hour_of_day)
