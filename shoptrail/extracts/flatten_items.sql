-- One row per item, and one for each event without items.
SELECT shard, event_timestamp, event_name, user_pseudo_id, session_id, transaction_id,
       n::INT AS item_position, products[n].sku::VARCHAR AS item_sku,
       products[n].category AS product_class, products[n].variant AS super_class,
       products[n].lob AS line_of_business, products[n].catalog AS item_catalog,
       products[n].price AS price, products[n].quantity AS quantity
FROM (
    SELECT *, unnest(if(len(products) > 0, generate_series(1, len(products)), [NULL])) AS n
    FROM flat_events
)
