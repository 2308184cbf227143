-- Cart adds with no purchase or further add in the following hour, and the next purchase.
WITH actions AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp AS t, event_name = 'purchase' AS buys FROM shop_events
    WHERE event_name IN ('add_to_cart', 'purchase') AND user_pseudo_id IS NOT NULL AND t IS NOT NULL
)
SELECT a.user_pseudo_id, a.t AS added_at, min(later.t) FILTER (later.buys) AS recovered_at
FROM actions a JOIN actions later ON later.user_pseudo_id = a.user_pseudo_id AND later.t >= a.t
WHERE NOT a.buys AND a.t + 3600000000 <= (SELECT max(t) FROM actions)
GROUP BY ALL
HAVING count(*) FILTER (later.t <= a.t + 3600000000 AND (later.buys OR later.t > a.t)) = 0
