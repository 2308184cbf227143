-- Each event day's totals, counted anew for every shard that added to it.
SELECT event_day AS date, (as_of - event_day)::INT AS delay_days,
       count(*) FILTER (shard_day <= as_of) AS event_count,
       count(DISTINCT session_id) FILTER (shard_day <= as_of) AS sessions,
       coalesce(sum(value) FILTER (shard_day <= as_of AND event_name = 'purchase'), 0) AS revenue,
       event_count / count(*) AS completeness
FROM report_events
JOIN (SELECT DISTINCT event_day, shard_day AS as_of FROM report_events) USING (event_day)
GROUP BY event_day, as_of
