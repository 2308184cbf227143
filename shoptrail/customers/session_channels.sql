-- Each session with the greatest channel label of its first source and medium.
WITH origins AS (
    SELECT user_pseudo_id, ga_session_id, source, medium FROM timed_session_events
    WHERE source IS NOT NULL AND medium IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id
                               ORDER BY event_timestamp, source, medium) = 1
)
SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS started_at, o.source, o.medium,
       coalesce(max(label), 'Other') AS channel_group,
       count(*) FILTER (event_name = 'purchase') > 0 AS converted
FROM timed_session_events
LEFT JOIN origins o USING (user_pseudo_id, ga_session_id)
LEFT JOIN channel_labels c ON c.source = o.source AND c.medium = o.medium
GROUP BY ALL
