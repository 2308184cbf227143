-- Every slug that is listed or viewed, with its traffic.
SELECT slug,
       CASE WHEN count(category_label) = 0 THEN 'unlisted'
            WHEN count(shard) = 0 THEN 'unvisited' ELSE 'listed' END AS status,
       count(shard) AS page_views, count(DISTINCT session_id) AS sessions,
       min(shard_day) AS first_seen, max(shard_day) AS last_seen
FROM (SELECT *, regexp_extract(page_location, '/categories/([^/]+)/', 1) AS slug
      FROM shop_events WHERE is_view AND slug != '')
FULL JOIN page_categories USING (slug)
GROUP BY slug
