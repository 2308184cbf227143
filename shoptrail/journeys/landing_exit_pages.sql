-- Where sessions begin and end, and how those that begin on a page turn out.
WITH ends AS (
    SELECT user_pseudo_id, ga_session_id, unnest([true, false]) AS lands,
           unnest([arg_min(page_path, view_no), arg_max(page_path, view_no)]) AS page
    FROM session_views GROUP BY user_pseudo_id, ga_session_id
), outcomes AS (
    SELECT user_pseudo_id, ga_session_id, count(*) FILTER (session_engaged = '1') AS engaged,
           list(DISTINCT event_name) AS names
    FROM timed_session_events GROUP BY ALL
)
SELECT page AS page_path, count(*) FILTER (lands) AS entrances, count(*) FILTER (NOT lands) AS exits,
       count(*) FILTER (lands AND engaged = 0) AS bounces,
       count(*) FILTER (lands AND 'add_to_cart' IN names) AS cart_sessions,
       count(*) FILTER (lands AND 'purchase' IN names) AS purchase_sessions
FROM ends JOIN outcomes USING (user_pseudo_id, ga_session_id) GROUP BY page
