-- The export state and the late rows of every calendar day.
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT coalesce(shard_day, intraday_day) AS day FROM flat_events)
), counted AS (
    SELECT date,
           (SELECT count(*) FROM flat_events WHERE shard_day = date) AS daily_rows,
           (SELECT count(*) FROM flat_events WHERE intraday_day = date) AS intraday_rows,
           (SELECT count(*) FROM flat_events WHERE event_day = date AND shard_day > date) AS late_rows,
           (SELECT max(shard_day - event_day)::INT FROM flat_events
            WHERE event_day = date AND shard_day > date) AS max_delay_days
    FROM calendar
)
SELECT date, CASE WHEN daily_rows > 0 THEN 'complete' WHEN intraday_rows > 0 THEN 'provisional'
                  ELSE 'missing' END AS status, * EXCLUDE (date)
FROM counted
