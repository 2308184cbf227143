-- What the sessions that add each SKU go on to do with it.
WITH actions AS (
    SELECT user_pseudo_id, ga_session_id, event_name AS action, event_timestamp AS t,
           unnest([p.sku FOR p IN products]) AS item_sku
    FROM timed_session_events WHERE event_name IN ('add_to_cart', 'remove_from_cart', 'purchase')
), adds AS (
    SELECT user_pseudo_id, ga_session_id, item_sku, a.t, list(DISTINCT later.action) AS afterwards
    FROM actions a JOIN actions later USING (user_pseudo_id, ga_session_id, item_sku)
    WHERE a.action = 'add_to_cart' AND later.t >= a.t GROUP BY ALL
), carts AS (
    SELECT item_sku, bool_or('purchase' IN afterwards) AS bought,
           bool_and('remove_from_cart' IN afterwards) AS removed
    FROM adds GROUP BY user_pseudo_id, ga_session_id, item_sku
)
SELECT item_sku, count(*) AS cart_sessions, count(*) FILTER (bought) AS bought_sessions,
       count(*) FILTER (removed AND NOT bought) AS removed_sessions,
       count(*) FILTER (NOT removed AND NOT bought) AS left_sessions,
       bought_sessions / cart_sessions AS purchase_rate
FROM carts GROUP BY item_sku
