-- Buyers scored by the share of buyers with a worse recency, frequency and spend.
WITH buyers AS (
    SELECT user_pseudo_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
           count(*) AS order_count, sum(round(amount * 100)::BIGINT)::BIGINT AS spend_cents
    FROM (SELECT *, make_timestamp(purchased_at)::DATE AS day FROM unique_transactions)
    WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
