-- Fact rows with every column, once for each range of shards that some job builds them from.
WITH ranged AS (
    SELECT *, (first_day, last_day, user_pseudo_id, session_id, join_key) AS page
    FROM fact_events
    JOIN (VALUES (DATE '2025-06-01', DATE '2026-02-28'), (DATE '2025-06-01', DATE '2026-03-15'),
                 (DATE '2025-06-01', DATE '2026-03-31'), (DATE '2025-06-01', DATE '2026-04-01'),
                 (DATE '2025-06-01', DATE '2026-03-30'), (DATE '2025-12-01', DATE '2026-04-01'))
        ranges(first_day, last_day)
    ON shard_day BETWEEN first_day AND last_day
), page_products AS (
    SELECT page, max(p.lob) AS lob, max(p.catalog) AS catalog, max(p.category) AS category,
           max(p.variant) AS variant, max(p.sku::VARCHAR) AS sku
    FROM (SELECT page, unnest(products) AS p FROM ranged)
    GROUP BY page
)
SELECT
    first_day, last_day, shard_day AS date, user_pseudo_id, session_id,
    max(market_id) AS market_id, max(priority_region) AS priority_region,
    max(lob) AS line_of_business, max(catalog) AS item_catalog, max(category) AS product_class,
    max(variant) AS super_class, max(sku) AS item_sku,
    true AS is_overall, bool_or(in_search) AS is_search, bool_or(in_pcp) AS is_pcp,
    bool_or(in_pdp) AS is_pdp, bool_or(in_my_account) AS is_my_account,
    bool_or(in_solutions) AS is_solutions,
    list_contains(list(event_name), 'add_to_cart') AS has_atc,
    list_contains(list(event_name), 'view_cart') AS has_view_cart,
    list_contains(list(event_name), 'begin_checkout') AS has_checkout,
    count(nullif(transaction_id, '(not set)')) > 0 AS has_purchase,
    bool_or(login = 'true') AS is_logged_in_session,
    list(DISTINCT event_name) AS names, max(page_title) AS title, max(page_location) AS url
FROM ranged LEFT JOIN page_products ON ranged.page IS NOT DISTINCT FROM page_products.page
GROUP BY first_day, last_day, shard_day, user_pseudo_id, session_id
