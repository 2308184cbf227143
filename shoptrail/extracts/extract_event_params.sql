-- One flat, typed row per event.
SELECT shard, event_day AS date, event_timestamp, event_name, user_pseudo_id, session_id, hostname,
       source, medium, campaign, ga_session_id, value, page_location, page_title, market_id,
       priority_region, login AS logged_in_status, session_engaged,
       coalesce(len(promoted) > list_unique(promoted), false) AS has_repeated_key
FROM (
    SELECT *, [p.key FOR p IN event_params
               IF p.key IN ('ga_session_id', 'value', 'page_location', 'page_title', 'market_id',
                            'priority_region', 'logged_in_status', 'session_engaged')] AS promoted
    FROM flat_events
)
