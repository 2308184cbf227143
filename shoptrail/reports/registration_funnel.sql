-- Sessions, engagement and form progress per day, session dimensions and channel.
SELECT date, coalesce(COLUMNS(['market_id', 'priority_region', 'line_of_business']), '(not set)'),
       (is_logged_in_session IS TRUE)::VARCHAR AS logged_in_status,
       source, medium, campaign, coalesce(label, 'Other') AS channel_group,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (is_engaged) AS sessions_engaged,
       sum(user_day_starts)::BIGINT AS session_start_events,
       count(*) FILTER (did_pageview) AS sessions_with_form_start,
       count(*) FILTER (did_registration_complete) AS sessions_with_registration_complete,
       count(*) FILTER (is_customer_true) AS sessions_with_customer_true,
       count(*) FILTER (is_customer_false) AS sessions_with_customer_false
FROM session_engagement
LEFT JOIN session_facts USING (date, user_pseudo_id, session_id)
LEFT JOIN registration_flags USING (user_pseudo_id, ga_session_id)
LEFT JOIN channel_labels USING (source, medium)
GROUP BY ALL
