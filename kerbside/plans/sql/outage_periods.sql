WITH counts AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS start, count(*) AS trips
    FROM cleaned GROUP BY ALL
),
hours AS (
    SELECT start, coalesce(trips, 0) AS recorded
    FROM range(TIMESTAMP '2015-01-15', TIMESTAMP '2015-02-15', INTERVAL 1 HOUR) AS grid(start)
    LEFT JOIN counts USING (start)
),
working_days AS (
    SELECT start::DATE FROM hours GROUP BY 1
    HAVING sum(recorded) > 0.1 * (SELECT sum(recorded) / 31 FROM hours)
),
norms AS (
    SELECT hour(start) AS clock, median(recorded) AS usual
    FROM hours WHERE start::DATE IN (FROM working_days) GROUP BY 1
),
quiet AS (
    SELECT *, start - to_hours(row_number() OVER (ORDER BY start)) AS run
    FROM hours JOIN norms ON clock = hour(start) WHERE recorded <= usual * 0.1
)
SELECT min(start) AS outage_start, max(start) + INTERVAL 1 HOUR AS outage_end, count(*) AS hours,
       sum(recorded)::BIGINT AS recorded_trips, sum(usual) AS usual_trips,
       usual_trips - recorded_trips * (1 + ln(usual_trips / greatest(recorded_trips, 1)))
           > ln(744 * 100) AS beyond_chance
FROM quiet
GROUP BY run
HAVING usual_trips > 0
