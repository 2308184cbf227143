-- Frequent sequences of two to five shopping events, grown from their earliest end in each session.
WITH RECURSIVE shopping AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_pseudo_id, ga_session_id) AS session,
           event_name, event_timestamp AS happened
    FROM timed_session_events
    WHERE event_name IN ('view_search_results', 'view_item_list', 'view_item', 'add_to_cart',
                         'view_cart', 'begin_checkout', 'purchase')
), held AS (
    SELECT session, event_name AS event_sequence, 1 AS sequence_length, min(happened) AS ended
    FROM shopping GROUP BY ALL
    UNION ALL
    SELECT session, event_sequence || ' > ' || event_name, sequence_length + 1, min(happened)
    FROM held JOIN shopping USING (session) WHERE happened > ended AND sequence_length < 5 GROUP BY ALL
)
SELECT event_sequence, sequence_length, count(*) AS sessions, sessions / total AS session_share
FROM (SELECT *, (SELECT max(session) FROM shopping) AS total FROM held WHERE sequence_length > 1)
GROUP BY event_sequence, sequence_length, total HAVING sessions * 50 >= total
