-- What becomes of each shard's export lines.
SELECT shard, count(DISTINCT payload) FILTER (status = 'loaded') AS stored_events,
       count(*) FILTER (status = 'loaded') - stored_events AS repeated_lines,
       count(*) FILTER (status = 'bad_json') AS bad_json_lines,
       count(*) FILTER (status = 'bad_field') AS bad_field_lines,
       count(DISTINCT user_pseudo_id) AS stored_users
FROM parsed_lines GROUP BY shard
