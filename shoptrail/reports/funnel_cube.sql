-- Distinct funnel counts for every subset of four dimensions.
SELECT report_month, market_id, line_of_business, logged_in_status,
       count(DISTINCT u) AS users, count(DISTINCT s) AS sessions,
       count(DISTINCT u) FILTER (has_atc) AS atc_users,
       count(DISTINCT u) FILTER (has_checkout) AS checkout_users,
       count(DISTINCT u) FILTER (has_purchase) AS purchase_users,
       count(DISTINCT s) FILTER (has_purchase) AS purchase_sessions
FROM (
    SELECT date_trunc('month', date)::DATE AS report_month,
           coalesce(COLUMNS(['market_id', 'line_of_business']), '(not set)'),
           (is_logged_in_session IS TRUE)::VARCHAR AS logged_in_status,
           user_pseudo_id AS u, session_id AS s, has_atc, has_checkout, has_purchase
    FROM session_facts
)
GROUP BY CUBE (report_month, market_id, line_of_business, logged_in_status)
HAVING count(*) > 0
