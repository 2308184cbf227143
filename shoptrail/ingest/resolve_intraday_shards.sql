-- The shard chosen for each date, and the provisional rows that it supersedes.
WITH dated AS (
    SELECT *, min(shard) OVER (PARTITION BY date) AS chosen_shard,
           min(shard) OVER (PARTITION BY date, user_pseudo_id, event_timestamp, event_name) AS best_shard
    FROM (SELECT *, coalesce(shard_day, intraday_day) AS date FROM flat_events)
    WHERE date IS NOT NULL
)
SELECT date, chosen_shard, count(*) FILTER (shard = chosen_shard) AS event_count,
       count(DISTINCT user_pseudo_id) FILTER (shard = chosen_shard) AS users,
       count(*) FILTER (shard != chosen_shard) AS superseded_rows,
       count(*) FILTER (best_shard != chosen_shard) AS unconfirmed_rows
FROM dated GROUP BY ALL
