-- Visits: a user's events with no pause of more than 30 minutes.
WITH paused AS (
    SELECT user_pseudo_id, ga_session_id, event_timestamp,
           event_timestamp - lag(event_timestamp)
               OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause
    FROM shop_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800e6)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit_no
    FROM paused
)
SELECT user_pseudo_id, visit_no, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS event_count, count(*) - count(ga_session_id) AS unnumbered_events,
       count(DISTINCT ga_session_id) AS session_numbers
FROM numbered GROUP BY ALL
