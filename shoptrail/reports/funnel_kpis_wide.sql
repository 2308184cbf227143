-- Distinct sessions and users per segment and stage, pivoted to one column each.
WITH members AS (
    SELECT date, coalesce(COLUMNS(['market_id', 'priority_region', 'line_of_business', 'item_catalog',
                                   'product_class', 'super_class', 'item_sku']), '(not set)'),
           user_pseudo_id AS u, session_id AS s, has_atc, has_view_cart, has_checkout, has_purchase,
           unnest(['overall', if(is_pdp, 'pdp', NULL), if(is_search, 'search', NULL),
                   if(is_pcp, 'pcp', NULL), if(is_my_account, 'accounts', NULL),
                   if(is_solutions, 'solutions', NULL),
                   if(is_logged_in_session, 'logged_in', NULL)]) AS segment
    FROM session_facts
), pivoted AS (
    PIVOT members
    ON segment IN ('overall', 'pdp', 'search', 'pcp', 'accounts', 'solutions', 'logged_in')
    USING count(DISTINCT s) AS sessions,
          count(DISTINCT if(has_atc, s, NULL)) AS atc_sessions,
          count(DISTINCT if(has_view_cart, s, NULL)) AS view_cart_sessions,
          count(DISTINCT if(has_checkout, s, NULL)) AS checkout_sessions,
          count(DISTINCT if(has_purchase, s, NULL)) AS purchase_sessions,
          count(DISTINCT u) AS users,
          count(DISTINCT if(has_atc, u, NULL)) AS atc_users,
          count(DISTINCT if(has_purchase, u, NULL)) AS purchase_users
)
SELECT date, market_id, priority_region, line_of_business, item_catalog, product_class, super_class,
       item_sku, COLUMNS('_sessions$'), COLUMNS('_users$')
FROM pivoted
