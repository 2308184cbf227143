-- The event-level channel report, under the rules in force and under the revised ones.
SELECT in_force, event_day AS date, market_id,
       coalesce(COLUMNS(['source', 'medium', 'campaign']), 'unknown'),
       coalesce(channel_group, 'Other') AS channel_group,
       count(DISTINCT u) AS users,
       count(DISTINCT u) FILTER (event_name = 'view_item_list') AS view_item_list_users,
       count(DISTINCT u) FILTER (event_name = 'view_item') AS view_item_users,
       count(DISTINCT u) FILTER (event_name = 'add_to_cart') AS add_to_cart_users,
       count(DISTINCT u) FILTER (event_name = 'purchase') AS purchase_users,
       coalesce(sum(value) FILTER (event_name = 'purchase'), 0) AS revenue
FROM (SELECT *, user_pseudo_id AS u, unnest([true, false]) AS in_force FROM flat_events)
LEFT JOIN rule_matches USING (source, medium, in_force)
WHERE shard_day BETWEEN DATE '2025-01-01' AND DATE '2026-04-01' AND ga_session_id IS NOT NULL
GROUP BY ALL
