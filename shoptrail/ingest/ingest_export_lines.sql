-- The status of each export line, and a few fields of those that load.
SELECT * EXCLUDE (delivered_at, payload, market_id) FROM parsed_lines
