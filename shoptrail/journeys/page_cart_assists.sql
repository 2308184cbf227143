-- Sessions that view each page, those that add afterwards, and the adds that it directly precedes.
WITH credited AS (
    SELECT arg_max(v.page_path, view_no) AS page
    FROM timed_session_events a JOIN session_views v USING (user_pseudo_id, ga_session_id)
    WHERE a.event_name = 'add_to_cart' AND v.event_timestamp <= a.event_timestamp
    GROUP BY user_pseudo_id, ga_session_id, a.event_timestamp
)
SELECT page_path, count(DISTINCT (user_pseudo_id, ga_session_id)) AS view_sessions,
       count(DISTINCT (user_pseudo_id, ga_session_id))
           FILTER (event_timestamp <= last_add) AS assisted_sessions,
       (SELECT count(*) FROM credited WHERE page = page_path) AS last_touch_adds
FROM session_views GROUP BY page_path
