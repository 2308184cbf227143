-- Moves between neighbouring views of different pages.
SELECT from_path, page_path AS to_path, count(*) AS moves,
       count(DISTINCT (user_pseudo_id, ga_session_id)) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS move_share
FROM session_views WHERE from_path != page_path GROUP BY from_path, page_path
