-- Runs of a user's form events with no pause of more than 30 minutes.
WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause
    FROM form_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS attempt,
           list_position(['pageview', 'user info', 'country dropdown', 'existing customer'], step) AS n
    FROM paused
)
SELECT user_pseudo_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS step_events, max(if(completes, 5, coalesce(n, 0))) AS furthest_step
FROM numbered GROUP BY user_pseudo_id, attempt
