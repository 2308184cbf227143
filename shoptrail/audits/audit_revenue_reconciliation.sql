-- Reported channel revenue beside the amounts on the purchase events.
WITH purchases AS (
    SELECT *, transaction_id NOT IN ('', '(not set)') AND row_number() OVER (
        PARTITION BY event_day, transaction_id ORDER BY value DESC NULLS LAST) = 1 AS is_greatest
    FROM report_events WHERE event_name = 'purchase'
)
SELECT event_day AS date, count(*) AS purchase_events,
       coalesce(any_value(reported), 0) AS reported_revenue,
       coalesce(sum(value) FILTER (ga_session_id IS NOT NULL), 0) AS event_revenue,
       coalesce(sum(value) FILTER (ga_session_id IS NULL), 0) AS sessionless_revenue,
       coalesce(sum(integer_value::DOUBLE) FILTER (value IS NULL), 0) AS integer_revenue,
       coalesce(sum(value) FILTER (is_greatest), 0) AS transaction_revenue
FROM purchases
LEFT JOIN (SELECT date AS day, sum(revenue) AS reported FROM channel_ecommerce GROUP BY ALL)
ON day IS NOT DISTINCT FROM event_day
GROUP BY event_day
