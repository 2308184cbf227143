-- Users, stages and revenue per day, session dimensions, traffic source and channel.
SELECT date, market_id, priority_region, line_of_business, logged_in_status,
       coalesce(COLUMNS(['source', 'medium', 'campaign']), 'unknown'),
       coalesce(label, 'Other') AS channel_group,
       count(DISTINCT u) AS users,
       count(DISTINCT u) FILTER (event_name = 'view_item_list') AS view_item_list_users,
       count(DISTINCT u) FILTER (event_name = 'view_item') AS view_item_users,
       count(DISTINCT u) FILTER (event_name = 'add_to_cart') AS add_to_cart_users,
       count(DISTINCT u) FILTER (event_name = 'purchase') AS purchase_users,
       coalesce(sum(value) FILTER (event_name = 'purchase'), 0) AS revenue
FROM (SELECT *, user_pseudo_id AS u FROM events_with_facts WHERE ga_session_id IS NOT NULL)
LEFT JOIN channel_labels USING (source, medium)
GROUP BY ALL
