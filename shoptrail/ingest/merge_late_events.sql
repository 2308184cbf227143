-- The stored events after the latest delivery of each key has replaced or joined them.
WITH stored AS (
    SELECT (shard, user_pseudo_id, event_timestamp, event_name) AS merge_key, * FROM flat_events
), winners AS (
    SELECT (shard, user_pseudo_id, event_timestamp, event_name) AS merge_key, *
    FROM parsed_lines WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY merge_key ORDER BY delivered_at DESC, line_id DESC) = 1
)
SELECT shard, user_pseudo_id, event_timestamp, event_name, market_id, value,
       if(EXISTS (SELECT 1 FROM stored s WHERE s.merge_key IS NOT DISTINCT FROM w.merge_key),
          'replaced', 'inserted') AS merge_action, line_id
FROM winners w
UNION ALL
SELECT shard, user_pseudo_id, event_timestamp, event_name, market_id, value, 'kept', NULL
FROM stored s ANTI JOIN winners w ON s.merge_key IS NOT DISTINCT FROM w.merge_key
