-- One row per shard day, user and session id.
SELECT * EXCLUDE (first_day, last_day, names, title, url) FROM session_days
WHERE first_day = DATE '2025-06-01' AND last_day = DATE '2026-04-01'
