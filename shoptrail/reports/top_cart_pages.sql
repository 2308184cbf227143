-- The ten pages with the most cart sessions per month and master category.
SELECT report_month, master_category,
       row_number() OVER (peers ORDER BY cart_sessions DESC, page_sessions, page_location)::INT
           AS page_rank,
       page_location, cart_sessions, page_sessions,
       cart_sessions / sum(cart_sessions) OVER peers AS cart_share
FROM (
    SELECT date_trunc('month', date)::DATE AS report_month, master_category, page_location,
           sum(sessions_that_added_to_cart)::BIGINT AS cart_sessions,
           sum(total_sessions_on_page)::BIGINT AS page_sessions
    FROM page_cart_influence WHERE date IS NOT NULL AND page_location IS NOT NULL
    GROUP BY ALL HAVING cart_sessions > 0
)
WINDOW peers AS (PARTITION BY report_month, master_category)
QUALIFY page_rank <= 10
