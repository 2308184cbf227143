-- The pages of each session up to its first cart add, with reloads merged.
SELECT list(page_path ORDER BY view_no) AS walk, first_add IS NOT NULL AS ends_in_cart
FROM session_views
WHERE page_path IS DISTINCT FROM from_path AND (event_timestamp > first_add) IS NOT TRUE
GROUP BY user_pseudo_id, ga_session_id, first_add
