-- Views, sessions and cart sessions per day, market, region and URL, over all hosts.
WITH marked AS (
    SELECT *, bool_or(event_name = 'add_to_cart') OVER (PARTITION BY session_id) AS carted
    FROM flat_events WHERE shard_day BETWEEN DATE '2025-06-01' AND DATE '2026-04-01'
)
SELECT event_day AS date, market_id, priority_region, pdp_brand, category_lookup,
       if(slug IS NULL AND contains(v.page_location, '/categories/'),
          'Other Category', master_category) AS master_category,
       page_type, v.page_location,
       count(DISTINCT session_id) AS total_sessions_on_page, count(*) AS total_page_views,
       count(DISTINCT session_id) FILTER (carted) AS sessions_that_added_to_cart
FROM marked v JOIN classify_pages p ON v.page_location IS NOT DISTINCT FROM p.page_location
WHERE is_view
GROUP BY ALL
