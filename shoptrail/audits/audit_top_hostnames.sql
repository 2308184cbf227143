-- The busiest pairs of day and host in the last full month.
SELECT shard_day AS date, hostname, count(*) AS event_count
FROM flat_events WHERE date_trunc('month', shard_day) = DATE '2026-03-01'
GROUP BY ALL ORDER BY event_count DESC, date, hostname NULLS LAST LIMIT 20
