-- Every host on every shard day, against its median on the same weekday of the four weeks before.
WITH sent AS (
    SELECT shard_day AS date, hostname, count(*) AS n FROM flat_events
    WHERE shard_day IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT g.date, g.hostname, coalesce(n, 0) AS event_count
    FROM (SELECT DISTINCT hostname, unnest((SELECT list(DISTINCT date) FROM sent)) AS date FROM sent) g
    LEFT JOIN sent s ON s.date = g.date AND s.hostname IS NOT DISTINCT FROM g.hostname
), compared AS (
    SELECT *, (SELECT if(count(*) >= 2, median(p.event_count::DOUBLE), NULL) FROM grid p
               WHERE p.hostname IS NOT DISTINCT FROM g.hostname
                 AND g.date - p.date IN (7, 14, 21, 28)) AS baseline
    FROM grid g
)
SELECT *, CASE WHEN event_count > 2 * baseline AND event_count - baseline >= 20 THEN 'spike'
               WHEN 2 * event_count < baseline AND baseline - event_count >= 20 THEN 'drop'
               ELSE 'none' END AS anomaly
FROM compared
