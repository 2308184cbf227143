-- The basic page report with its rank and position in presentation order.
SELECT *,
       rank() OVER (ORDER BY date DESC NULLS LAST, sessions_that_added_to_cart DESC) AS order_rank,
       row_number() OVER (ORDER BY date DESC NULLS LAST, sessions_that_added_to_cart DESC,
                          page_location NULLS FIRST, market_id NULLS FIRST,
                          priority_region NULLS FIRST) AS row_position
FROM page_cart_influence_basic
