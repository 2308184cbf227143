-- The views and shopping events behind the session facts, with the site areas they lie in.
SELECT *,
    event_name = 'view_search_results' OR page_path LIKE '%/search/%' AS in_search,
    regexp_full_match(page_path, '(.*/)?categories/[^/]+/?') AS in_pcp,
    regexp_full_match(page_path, '(.*/)?categories/[^/]+/[^/]+/?')
        OR page_path LIKE '%/Addons/%' AS in_pdp,
    page_path LIKE '%/my-account/%' AS in_my_account,
    page_path LIKE '%/solutions/%' AS in_solutions
FROM report_events
WHERE is_view OR event_name IN ('view_search_results', 'view_item_list', 'view_item', 'add_to_cart',
                                'view_cart', 'begin_checkout', 'purchase')
