-- Every URL with its shorter forms and its traffic.
SELECT page_location, join_key, page_path,
       regexp_replace(page_location, '^https?://[^/]+', '') AS full_path,
       count(*) AS event_count, count(*) OVER (PARTITION BY join_key) AS key_variants
FROM flat_events GROUP BY page_location, join_key, page_path
