-- Rows kept and dropped per shard when each set of copies keeps one row in its least shard.
WITH numbered AS (
    SELECT shard, row_number() OVER copies AS n, first(shard) OVER copies AS home
    FROM (SELECT shard, to_json(struct_pack(*COLUMNS(* EXCLUDE (shard))))::VARCHAR AS content
          FROM web_events)
    WINDOW copies AS (PARTITION BY content ORDER BY shard)
)
SELECT shard, count(*) AS rows_in, count(*) FILTER (n = 1) AS rows_kept,
       count(*) FILTER (n > 1 AND shard = home) AS dropped_within,
       count(*) FILTER (shard != home) AS dropped_across
FROM numbered GROUP BY shard
