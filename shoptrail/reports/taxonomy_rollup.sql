-- Views, sessions and cart sessions at every level of the taxonomy.
WITH marked AS (
    SELECT *, bool_or(event_name = 'add_to_cart') OVER (PARTITION BY session_id) AS carted
    FROM shop_events
), classified AS (
    SELECT master_category, category_lookup, coalesce(pdp_brand, '(not set)') AS pdp_brand,
           session_id, carted
    FROM marked v JOIN classify_pages p ON v.page_location IS NOT DISTINCT FROM p.page_location
    WHERE is_view
)
SELECT (3 - bit_count(grouping(master_category, category_lookup, pdp_brand)))::INT AS depth,
       master_category, category_lookup, pdp_brand, count(*) AS page_views,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (carted) AS cart_sessions,
       cart_sessions / nullif(sessions, 0) AS cart_rate
FROM classified
GROUP BY ROLLUP (master_category, category_lookup, pdp_brand)
HAVING count(*) > 0
