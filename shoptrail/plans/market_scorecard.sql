-- Each report's sums per date and market, side by side.
WITH places AS (
    SELECT date, market_id FROM funnel_kpis_wide UNION SELECT date, market_id FROM channel_ecommerce
    UNION SELECT date, market_id FROM registration_funnel
    UNION SELECT date, market_id FROM page_cart_influence
)
SELECT date, market_id,
       (SELECT sum(overall_sessions)::BIGINT FROM funnel_kpis_wide r
        WHERE r.date IS NOT DISTINCT FROM p.date AND r.market_id = p.market_id) AS sessions,
       (SELECT sum(overall_purchase_sessions)::BIGINT FROM funnel_kpis_wide r
        WHERE r.date IS NOT DISTINCT FROM p.date AND r.market_id = p.market_id) AS purchase_sessions,
       (SELECT sum(r.revenue) FROM channel_ecommerce r
        WHERE r.date IS NOT DISTINCT FROM p.date AND r.market_id = p.market_id) AS revenue,
       (SELECT sum(sessions_with_registration_complete)::BIGINT FROM registration_funnel r
        WHERE r.date IS NOT DISTINCT FROM p.date AND r.market_id = p.market_id) AS registrations,
       (SELECT sum(total_page_views)::BIGINT FROM page_cart_influence r
        WHERE r.date IS NOT DISTINCT FROM p.date AND r.market_id = p.market_id) AS page_views
FROM places p
