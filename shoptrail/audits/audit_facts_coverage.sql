-- Why events do or do not find their fact row, and how many share a session id across users.
SELECT date,
       CASE WHEN session_id IS NULL THEN 'no_session' WHEN has_facts THEN 'matched'
            WHEN known THEN 'other_date' ELSE 'no_facts' END AS outcome,
       count(*) AS event_count, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (owners > 1) AS colliding_events
FROM events_with_facts
LEFT JOIN (SELECT DISTINCT user_pseudo_id, session_id, true AS known FROM session_facts)
USING (user_pseudo_id, session_id)
LEFT JOIN (SELECT session_id, count(DISTINCT user_pseudo_id) AS owners FROM report_events GROUP BY ALL)
USING (session_id)
GROUP BY ALL
