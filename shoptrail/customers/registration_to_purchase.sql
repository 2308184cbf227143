-- The orders of each registered user, before and after their first completed form.
SELECT user_pseudo_id, registered_at, min(purchased_at) FILTER (days >= 0) AS first_purchase_at,
       count(*) FILTER (days >= 0 AND days < 30) AS orders_30d,
       coalesce(sum(amount) FILTER (days >= 0 AND days < 30), 0) AS revenue_30d,
       count(*) FILTER (days < 0) > 0 AS bought_before
FROM (
    SELECT *, (purchased_at - registered_at) / 86400e6 AS days
    FROM (SELECT user_pseudo_id, min(event_timestamp) AS registered_at FROM form_events
          WHERE completes AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL)
    LEFT JOIN unique_transactions USING (user_pseudo_id)
)
GROUP BY ALL
