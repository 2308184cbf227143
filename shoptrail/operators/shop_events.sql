-- Events of the shop's own host in final daily shards.
SELECT * FROM flat_events WHERE shard_day IS NOT NULL AND hostname = 'shop.example.com'
