-- Row and list counts of each reported shard.
SELECT shard, shard_day AS date, count(*) AS event_count,
       coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count, count(*) - count(items) AS null_item_lists,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM flat_events WHERE shard_day BETWEEN DATE '2025-06-01' AND DATE '2026-04-01'
GROUP BY ALL
