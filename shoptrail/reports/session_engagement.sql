-- Engagement per day, traffic source and session, with the session starts of its user that day.
WITH units AS (
    SELECT event_day AS date, coalesce(COLUMNS(['source', 'medium', 'campaign']), 'unknown'),
           user_pseudo_id, ga_session_id, session_id,
           count(*) FILTER (session_engaged = '1') > 0 AS is_engaged
    FROM report_events WHERE ga_session_id IS NOT NULL GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM report_events e
    WHERE e.event_name = 'session_start' AND e.ga_session_id IS NOT NULL
      AND e.event_day = u.date AND e.user_pseudo_id = u.user_pseudo_id
      AND e.source = u.source AND e.medium = u.medium AND e.campaign = u.campaign
) AS user_day_starts
FROM units u
