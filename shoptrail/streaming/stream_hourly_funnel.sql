-- Events and distinct stage users per hour and market.
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
       coalesce(market_id, '(not set)') AS market_id, count(*) AS event_count, count(DISTINCT u) AS users,
       count(DISTINCT u) FILTER (event_name = 'view_item') AS view_item_users,
       count(DISTINCT u) FILTER (event_name = 'add_to_cart') AS atc_users,
       count(DISTINCT u) FILTER (event_name = 'begin_checkout') AS checkout_users,
       count(DISTINCT u) FILTER (event_name = 'purchase') AS purchase_users
FROM (SELECT *, user_pseudo_id AS u FROM shop_events WHERE event_timestamp IS NOT NULL)
GROUP BY ALL
