-- Each fact row under every segment that it holds.
SELECT date, user_pseudo_id, session_id, segment, has_atc, has_view_cart, has_checkout, has_purchase
FROM fact_segments WHERE first_day = DATE '2025-06-01' AND last_day = DATE '2026-04-01'
