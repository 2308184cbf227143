-- Distinct users, sessions and stage users with one row per segment.
SELECT date, coalesce(COLUMNS(['market_id', 'priority_region', 'line_of_business', 'item_catalog',
                               'product_class', 'super_class', 'item_sku']), '(not set)'),
       segment, (is_logged_in_session IS TRUE)::VARCHAR AS logged_in_status,
       coalesce(title, '(not set)') AS page_title, coalesce(url, '(not set)') AS page_location,
       count(DISTINCT u) AS total_users, count(DISTINCT session_id) AS sessions,
       count(DISTINCT u) FILTER ('view_item' IN names) AS view_item_users,
       count(DISTINCT u) FILTER ('view_item_list' IN names) AS view_item_list_users,
       count(DISTINCT u) FILTER (has_atc) AS atc_users,
       count(DISTINCT u) FILTER (has_checkout) AS checkout_users,
       count(DISTINCT u) FILTER (has_purchase) AS purchase_users
FROM (SELECT *, user_pseudo_id AS u FROM fact_segments WHERE first_day = DATE '2025-12-01')
GROUP BY ALL
