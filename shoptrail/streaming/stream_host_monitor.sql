-- Events, missing ids and late events per host and sliding 24-hour window.
SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(event_timestamp)) - to_hours(back) AS window_start,
       hostname, count(*) AS event_count, count(*) - count(user_pseudo_id) AS no_user_events,
       count(*) - count(ga_session_id) AS no_session_events,
       count(*) FILTER (shard_day > utc_day) AS late_events
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM flat_events)
WHERE shard_day IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
