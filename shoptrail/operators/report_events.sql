-- Shop events from the first reported shard to the day before the run date.
SELECT * FROM shop_events WHERE shard_day >= DATE '2025-06-01' AND shard_day < DATE '2026-04-02'
