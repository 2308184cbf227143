-- Active and buying users per week of first activity and weeks since.
WITH placed AS (
    SELECT *, date_trunc('week', min(date) OVER (PARTITION BY user_pseudo_id))::DATE AS cohort_week
    FROM session_facts WHERE user_pseudo_id IS NOT NULL
)
SELECT cohort_week, ((date - cohort_week) // 7)::INT AS week_offset, cohort_users,
       count(DISTINCT user_pseudo_id) AS active_users,
       count(DISTINCT user_pseudo_id) FILTER (has_purchase) AS purchase_users,
       active_users / cohort_users AS retention
FROM placed
JOIN (SELECT cohort_week, count(DISTINCT user_pseudo_id) AS cohort_users FROM placed GROUP BY ALL)
USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_users
