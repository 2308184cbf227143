-- Views of a product paired with its cart adds in the next 30 minutes of the same session.
WITH contacts AS (
    SELECT user_pseudo_id, ga_session_id, event_name, event_timestamp,
           unnest([p.sku FOR p IN products]) AS item_sku
    FROM timed_session_events
)
SELECT DISTINCT user_pseudo_id, ga_session_id, item_sku, v.event_timestamp AS viewed_at,
       a.event_timestamp AS added_at, (added_at - viewed_at) / 1e6 AS seconds_between
FROM contacts v JOIN contacts a USING (user_pseudo_id, ga_session_id, item_sku)
WHERE v.event_name = 'view_item' AND a.event_name = 'add_to_cart' AND seconds_between BETWEEN 0 AND 1800
