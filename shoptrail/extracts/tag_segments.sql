-- Views and shopping events with the site areas they lie in.
SELECT shard_day AS date, user_pseudo_id, session_id, event_timestamp, event_name, page_path,
       true AS is_overall, in_search AS is_search, in_pcp AS is_pcp, in_pdp AS is_pdp,
       in_my_account AS is_my_account, in_solutions AS is_solutions
FROM fact_events
