-- The final facts, each with the first load after which a full rebuild gives that very row.
WITH snapshots AS (
    SELECT * EXCLUDE (first_day, last_day, names, title, url),
           list_position(['2026-02-28', '2026-03-15', '2026-03-31', '2026-04-01']::DATE[], last_day) AS load
    FROM session_days WHERE first_day = DATE '2025-06-01'
)
SELECT * EXCLUDE (load), min(load) AS last_changed_load
FROM snapshots GROUP BY ALL HAVING max(load) = 4
