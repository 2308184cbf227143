-- Distinct users of the last 1, 7 and 28 days, for every calendar day.
WITH active AS (
    SELECT date AS day, user_pseudo_id AS u, has_purchase, min(date) OVER (PARTITION BY u) AS first_day
    FROM session_facts WHERE user_pseudo_id IS NOT NULL
)
SELECT date, count(DISTINCT u) FILTER (day = date) AS users_1d,
       count(DISTINCT u) FILTER (date - day < 7) AS users_7d, count(DISTINCT u) AS users_28d,
       count(DISTINCT u) FILTER (has_purchase) AS purchase_users_28d,
       count(DISTINCT u) FILTER (first_day = date) AS new_users
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM active)
LEFT JOIN active ON day BETWEEN date - 27 AND date
GROUP BY date
