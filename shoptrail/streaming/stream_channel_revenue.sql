-- Distinct purchases and their revenue per event day and channel label.
SELECT event_day AS date, channel_group, count(*) AS purchases, coalesce(sum(value), 0) AS revenue
FROM (
    SELECT DISTINCT user_pseudo_id, event_timestamp, event_day, transaction_id, source, medium, value,
           coalesce(label, 'Other') AS channel_group
    FROM shop_events LEFT JOIN channel_labels USING (source, medium) WHERE event_name = 'purchase'
)
GROUP BY ALL
