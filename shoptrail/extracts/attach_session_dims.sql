-- Events per day, session and name, with the filled dimensions of their fact row.
SELECT date, user_pseudo_id, session_id, event_name, market_id, priority_region, line_of_business,
       item_catalog, product_class, super_class, item_sku, logged_in_status, count(*) AS event_count
FROM events_with_facts GROUP BY ALL
