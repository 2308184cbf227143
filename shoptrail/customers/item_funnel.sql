-- Sessions per stage, units and revenue for each month and SKU.
SELECT date_trunc('month', shard_day)::DATE AS report_month,
       coalesce(p.sku::VARCHAR, '(not set)') AS item_sku,
       count(DISTINCT session) FILTER (event_name = 'view_item_list') AS list_sessions,
       count(DISTINCT session) FILTER (event_name = 'view_item') AS view_sessions,
       count(DISTINCT session) FILTER (event_name = 'add_to_cart') AS cart_sessions,
       count(DISTINCT session) FILTER (event_name = 'purchase') AS purchase_sessions,
       sum(sold)::BIGINT AS units, coalesce(sum(sold * p.price), 0) AS item_revenue
FROM (
    SELECT *, if(event_name = 'purchase', coalesce(p.quantity, 1), 0) AS sold
    FROM (SELECT shard_day, event_name, unnest(products) AS p,
                 if(in_session, (user_pseudo_id, ga_session_id), NULL) AS session FROM shop_events)
)
WHERE event_name IN ('view_item_list', 'view_item', 'add_to_cart', 'purchase')
GROUP BY ALL
