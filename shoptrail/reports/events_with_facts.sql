-- Reported shop events with the filled dimensions of their session on their event day.
SELECT e.* EXCLUDE (market_id, priority_region), e.event_day AS date, f.date IS NOT NULL AS has_facts,
       coalesce(f.market_id, '(not set)') AS market_id,
       coalesce(f.priority_region, '(not set)') AS priority_region,
       coalesce(COLUMNS(['line_of_business', 'item_catalog', 'product_class', 'super_class',
                         'item_sku']), '(not set)'),
       (is_logged_in_session IS TRUE)::VARCHAR AS logged_in_status
FROM report_events e LEFT JOIN session_facts f
ON f.date = e.event_day AND f.user_pseudo_id = e.user_pseudo_id AND f.session_id = e.session_id
