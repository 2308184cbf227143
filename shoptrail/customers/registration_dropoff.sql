-- Sessions that do, end with or skip each form step, per channel.
WITH forms AS (
    SELECT coalesce(channel_group, 'Other') AS channel_group, unnest([1, 2, 3, 4, 5]) AS step,
           [did_pageview, did_user_info, did_country_dropdown, did_existing_customer,
            did_registration_complete] AS done
    FROM registration_flags LEFT JOIN session_channels USING (user_pseudo_id, ga_session_id)
)
SELECT channel_group, step, count(*) FILTER (done[step]) AS sessions_done,
       count(*) FILTER (done[step] AND NOT list_contains(done[step + 1:], true)) AS sessions_ended,
       count(*) FILTER (NOT done[step] AND list_contains(done[step + 1:], true)) AS sessions_skipped,
       count(*) FILTER (done[step] AND done[5]) / nullif(sessions_done, 0) AS completion_rate
FROM forms WHERE list_contains(done, true) GROUP BY channel_group, step
