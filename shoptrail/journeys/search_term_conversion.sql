-- Searches per term, and the sessions that refine the term or add to the cart afterwards.
WITH searched AS (
    SELECT DISTINCT user_pseudo_id, ga_session_id, event_timestamp,
           trim(regexp_replace(lower(search_term), '[\s\v\x85\p{Z}]+', ' ', 'g')) AS term
    FROM timed_session_events WHERE event_name = 'view_search_results' AND term != ''
), session_terms AS (
    SELECT user_pseudo_id, ga_session_id, term, count(*) AS n, min(event_timestamp) AS began
    FROM searched GROUP BY ALL
)
SELECT term AS search_term, sum(n)::BIGINT AS searches, count(*) AS sessions,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM searched o
           WHERE o.user_pseudo_id = t.user_pseudo_id AND o.ga_session_id = t.ga_session_id
             AND o.term != t.term AND o.event_timestamp > began)) AS refined_sessions,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM timed_session_events o
           WHERE o.user_pseudo_id = t.user_pseudo_id AND o.ga_session_id = t.ga_session_id
             AND o.event_name = 'add_to_cart' AND o.event_timestamp >= began)) AS cart_sessions
FROM session_terms t GROUP BY term
