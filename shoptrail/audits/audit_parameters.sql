-- Slots and repeats of every event and item parameter key.
WITH all_bags AS MATERIALIZED (
    SELECT *, row_number() OVER () AS bag_id FROM (
        SELECT 'event' AS scope, shard, event_params AS bag FROM web_events
        UNION ALL SELECT 'item', shard, unnest([i.item_params FOR i IN items]) FROM web_events
    )
), all_entries AS (
    SELECT scope, shard, bag_id, e.key AS param_key, e.value.string_value AS s,
           e.value.int_value AS i, e.value.double_value AS d,
           count(*) OVER (PARTITION BY bag_id, e.key) AS in_bag
    FROM (SELECT scope, shard, bag_id, unnest(bag) AS e FROM all_bags)
)
SELECT scope, param_key, count(*) AS entries, count(s) AS string_entries, count(i) AS int_entries,
       count(d) AS double_entries,
       count(*) FILTER (s IS NULL AND i IS NULL AND d IS NULL) AS empty_entries,
       count(DISTINCT bag_id) AS bags, count(DISTINCT bag_id) FILTER (in_bag > 1) AS repeated_bags,
       min(shard) AS first_shard, max(shard) AS last_shard
FROM all_entries GROUP BY ALL
