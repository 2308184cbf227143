-- Order revenue per channel, from joining every order with each of its touches.
WITH touches AS (
    SELECT coalesce(channel_group, 'Unattributed') AS channel_group, amount,
           row_number() OVER (PARTITION BY transaction_id ORDER BY started_at, ga_session_id) AS place,
           count(*) OVER (PARTITION BY transaction_id) AS n
    FROM unique_transactions o LEFT JOIN session_channels s
    ON s.user_pseudo_id = o.user_pseudo_id AND purchased_at - started_at BETWEEN 0 AND 30 * 86400e6
)
SELECT channel_group, sum(if(place = 1, amount, 0)) AS first_touch_revenue,
       sum(if(place = n, amount, 0)) AS last_touch_revenue,
       sum(1 / n) AS linear_orders, sum(amount / n) AS linear_revenue
FROM touches GROUP BY channel_group
