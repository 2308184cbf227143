-- Each rule of either rule table with each pair of source and medium that it matches.
WITH pairs AS (
    SELECT DISTINCT coalesce(source, 'unknown') AS source, coalesce(medium, 'unknown') AS medium
    FROM flat_events
), rules AS (
    SELECT *, true AS in_force FROM channel_mapping
    UNION ALL SELECT *, false FROM channel_mapping_draft
)
SELECT * FROM pairs JOIN rules
ON regexp_matches(lower(medium), medium_pattern) AND regexp_matches(lower(source), source_pattern)
