-- The views with a URL of each session, with the page before and the session's cart adds.
SELECT user_pseudo_id, ga_session_id, event_timestamp, page_path, first_add, last_add,
       row_number() OVER in_order AS view_no, lag(page_path) OVER in_order AS from_path
FROM timed_session_events
LEFT JOIN (
    SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS first_add, max(event_timestamp) AS last_add
    FROM timed_session_events WHERE event_name = 'add_to_cart' GROUP BY ALL
) USING (user_pseudo_id, ga_session_id)
WHERE is_view AND page_location IS NOT NULL
WINDOW in_order AS (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp, page_path)
