-- Every export line with its status, found by checking each JSON node against its declared type.
WITH objects AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS doc
    FROM export_lines
), nodes AS (
    SELECT line_id, node.type AS kind, node.atom::VARCHAR AS atom,
           regexp_replace(regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g'),
                          '^\$\.(event_params|items\[\]\.item_params)', 'bag') AS place
    FROM objects, json_tree(doc) node
), misfits AS (
    SELECT line_id FROM nodes
    WHERE kind != 'NULL' AND CASE
        WHEN place IN ('bag', '$.items') THEN kind != 'ARRAY'
        WHEN place IN ('bag[]', 'bag[].value', '$.device', '$.device.web_info', '$.traffic_source',
                       '$.ecommerce', '$.items[]') THEN kind != 'OBJECT'
        WHEN place IN ('$.event_timestamp', 'bag[].value.int_value', '$.items[].quantity')
            THEN kind NOT IN ('BIGINT', 'UBIGINT') OR try_cast(atom AS BIGINT) IS NULL
        WHEN place IN ('bag[].value.double_value', '$.items[].price')
            THEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN place IN ('$.event_date', '$.event_name', '$.user_pseudo_id', '$.user_id', 'bag[].key',
                       'bag[].value.string_value', '$.device.web_info.hostname',
                       '$.traffic_source.source', '$.traffic_source.medium', '$.traffic_source.name',
                       '$.ecommerce.transaction_id', '$.items[].item_category',
                       '$.items[].item_variant') THEN kind != 'VARCHAR' END
), judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN line_id NOT IN (SELECT line_id FROM misfits)
         AND (doc ->> 'event_name') IS NOT NULL AND (doc ->> 'event_timestamp') IS NOT NULL
         AND regexp_full_match(doc ->> 'event_date', '[0-9]{8}')
         AND try_strptime(doc ->> 'event_date', '%Y%m%d') >= DATE '0001-01-01' THEN 'loaded'
        ELSE 'bad_field' END AS status
    FROM objects
), typed AS (
    SELECT *, json_transform(if(status = 'loaded', doc, NULL), '{
        "event_timestamp": "BIGINT", "event_name": "VARCHAR", "user_pseudo_id": "VARCHAR",
        "event_params": [{"key": "VARCHAR", "value":
            {"string_value": "VARCHAR", "int_value": "BIGINT", "double_value": "DOUBLE"}}],
        "items": ["JSON"]}') AS e
    FROM judged
)
SELECT line_id, shard, delivered_at, payload, status, e.event_timestamp, e.event_name, e.user_pseudo_id,
       [p.value.int_value FOR p IN e.event_params IF p.key = 'ga_session_id'][1] AS ga_session_id,
       [p.value.string_value FOR p IN e.event_params IF p.key = 'page_title'][1] AS page_title,
       [p.value.string_value FOR p IN e.event_params IF p.key = 'market_id'][1] AS market_id,
       [p.value.double_value FOR p IN e.event_params IF p.key = 'value'][1] AS value,
       if(status = 'loaded', coalesce(len(e.items), 0), NULL)::INT AS item_count
FROM typed
