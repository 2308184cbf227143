-- First, last and number of daily shards, up to and including the run date.
SELECT min(shard) AS earliest_shard, max(shard) AS latest_shard, count(DISTINCT shard) AS total_shards
FROM flat_events WHERE shard_day BETWEEN DATE '2025-12-01' AND DATE '2026-04-02'
