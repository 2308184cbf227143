-- Views and shopping events with the greatest item attributes of their session and page.
SELECT shard_day AS date, user_pseudo_id, session_id, event_timestamp, event_name, join_key,
       max(list_max([p.sku::VARCHAR FOR p IN products])) OVER page AS enriched_sku,
       max(list_max([p.category FOR p IN products])) OVER page AS enriched_product_class,
       max(list_max([p.variant FOR p IN products])) OVER page AS enriched_super_class,
       max(list_max([p.lob FOR p IN products])) OVER page AS enriched_lob,
       max(list_max([p.catalog FOR p IN products])) OVER page AS enriched_item_catalog
FROM fact_events
WINDOW page AS (PARTITION BY user_pseudo_id, session_id, join_key)
