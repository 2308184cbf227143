-- Views, sessions and cart sessions per day, session dimensions, URL and title.
WITH marked AS (
    SELECT *, bool_or(event_name = 'add_to_cart') OVER (PARTITION BY session_id) AS carted
    FROM events_with_facts
)
SELECT date, market_id, priority_region, line_of_business, item_catalog, product_class, super_class,
       item_sku, logged_in_status, p.* EXCLUDE (page_location, slug, event_count), v.page_location,
       coalesce(page_title, '(not set)') AS page_title,
       count(DISTINCT session_id) AS total_sessions_on_page, count(*) AS total_page_views,
       count(DISTINCT session_id) FILTER (carted) AS sessions_that_added_to_cart
FROM marked v JOIN classify_pages p ON v.page_location IS NOT DISTINCT FROM p.page_location
WHERE is_view
GROUP BY ALL
