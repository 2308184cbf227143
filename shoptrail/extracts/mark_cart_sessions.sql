-- Views per session id and path, and whether that id ever adds to the cart.
SELECT session_id, page_path, count(*) AS views,
       session_id IS NOT NULL AND carted AS is_cart_session
FROM (SELECT *, bool_or(event_name = 'add_to_cart') OVER (PARTITION BY session_id) AS carted
      FROM report_events)
WHERE is_view GROUP BY ALL
