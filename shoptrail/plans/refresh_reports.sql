-- Rows, dates and lead metric of the six tables of the daily run.
SELECT * FROM rebuild_funnel
UNION ALL
SELECT 'funnel_kpis_tall', count(*), min(date), max(date), coalesce(sum(sessions), 0)::BIGINT
FROM funnel_kpis_tall
UNION ALL
SELECT 'channel_ecommerce', count(*), min(date), max(date), coalesce(sum(users), 0)::BIGINT
FROM channel_ecommerce
UNION ALL
SELECT 'registration_funnel', count(*), min(date), max(date), coalesce(sum(sessions), 0)::BIGINT
FROM registration_funnel
UNION ALL
SELECT 'page_cart_influence', count(*), min(date), max(date), coalesce(sum(total_page_views), 0)::BIGINT
FROM page_cart_influence
