-- Sessions, views and cart sessions per event day and path.
SELECT event_day AS date, page_path, count(DISTINCT session_id) AS total_sessions_on_page,
       count(*) AS total_page_views,
       count(DISTINCT session_id) FILTER (carted) AS sessions_that_added_to_cart
FROM (SELECT *, bool_or(event_name = 'add_to_cart') OVER (PARTITION BY session_id) AS carted
      FROM shop_events)
WHERE is_view GROUP BY ALL
