-- Each user's busiest minute of distinct views.
WITH bursts AS (
    SELECT *, count(*) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS burst
    FROM (SELECT DISTINCT user_pseudo_id, event_timestamp, utc_day, page_location FROM shop_events
          WHERE is_view AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL)
)
SELECT user_pseudo_id, count(*) AS page_views, count(DISTINCT utc_day) AS active_days,
       max(burst) AS peak_views,
       first(event_timestamp ORDER BY burst DESC, event_timestamp) AS peak_started_at,
       peak_views >= 20 AS is_robot
FROM bursts GROUP BY user_pseudo_id
