-- One row per transaction id, from its earliest timed purchase.
SELECT transaction_id, user_pseudo_id, event_timestamp AS purchased_at, amount,
       count(*) OVER fired AS purchase_events, count(DISTINCT amount) OVER fired > 1 AS amount_conflict,
       EXISTS (SELECT 1 FROM shop_events r
               WHERE r.event_name = 'refund' AND r.transaction_id = p.transaction_id) AS refunded
FROM (SELECT *, coalesce(value, integer_value, 0) AS amount FROM shop_events) p
WHERE event_name = 'purchase' AND event_timestamp IS NOT NULL AND transaction_id NOT IN ('', '(not set)')
WINDOW fired AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (fired ORDER BY event_timestamp, amount DESC, user_pseudo_id NULLS LAST) = 1
