-- Every source and medium with its channels, as sent and with nulls taken as unknown.
WITH listed AS (
    SELECT source, medium, count(*) AS n,
           string_agg(coalesce(label, 'Other'), '|' ORDER BY coalesce(label, 'Other')) AS names
    FROM channel_labels GROUP BY ALL
)
SELECT e.source, e.medium, coalesce(sent.names, 'Other') AS channel_groups,
       coalesce(sent.n, 0)::INT AS matching_rules,
       coalesce(filled.names, 'Other') AS filled_channel_groups,
       count(*) AS event_count, count(DISTINCT user_pseudo_id) AS users
FROM flat_events e
LEFT JOIN listed sent ON sent.source = e.source AND sent.medium = e.medium
LEFT JOIN listed filled
ON filled.source = coalesce(e.source, 'unknown') AND filled.medium = coalesce(e.medium, 'unknown')
WHERE shard_day IS NOT NULL
GROUP BY ALL
