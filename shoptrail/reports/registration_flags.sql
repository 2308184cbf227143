-- The form steps and answers of each user and session number.
SELECT user_pseudo_id, ga_session_id,
       count(*) FILTER (step = 'pageview') > 0 AS did_pageview,
       count(*) FILTER (step = 'user info') > 0 AS did_user_info,
       count(*) FILTER (step = 'country dropdown') > 0 AS did_country_dropdown,
       count(reply) > 0 AS did_existing_customer,
       count(*) FILTER (completes) > 0 AS did_registration_complete,
       count(*) FILTER (reply = 'customer - true') > 0 AS is_customer_true,
       count(*) FILTER (reply = 'customer - false') > 0 AS is_customer_false
FROM (SELECT *, if(step = 'existing customer', answer, NULL) AS reply FROM form_events)
WHERE ga_session_id IS NOT NULL AND shard_day BETWEEN DATE '2025-06-01' AND DATE '2026-04-01'
GROUP BY ALL
