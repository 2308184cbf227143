-- Every exported event with its nested fields and parameters as plain columns.
SELECT
    shard, event_timestamp, event_name, user_pseudo_id, user_id, event_params, items,
    CASE WHEN regexp_full_match(shard, '[0-9]{8}') AND shard >= '0001'
         THEN try_strptime(shard, '%Y%m%d')::DATE END AS shard_day,
    CASE WHEN regexp_full_match(shard, 'intraday_[0-9]{8}') AND shard[10:] >= '0001'
         THEN try_strptime(shard[10:], '%Y%m%d')::DATE END AS intraday_day,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
         THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_day,
    make_timestamp(event_timestamp)::DATE AS utc_day,
    device.web_info.hostname AS hostname,
    traffic_source.source AS source,
    traffic_source.medium AS medium,
    traffic_source.name AS campaign,
    ecommerce.transaction_id AS transaction_id,
    [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS ga_session_id,
    [p.value.double_value FOR p IN event_params IF p.key = 'value'][1] AS value,
    [p.value.int_value FOR p IN event_params IF p.key = 'value'][1] AS integer_value,
    [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS page_location,
    [p.value.string_value FOR p IN event_params IF p.key = 'page_title'][1] AS page_title,
    [p.value.string_value FOR p IN event_params IF p.key = 'market_id'][1] AS market_id,
    [p.value.string_value FOR p IN event_params IF p.key = 'priority_region'][1] AS priority_region,
    [p.value.string_value FOR p IN event_params IF p.key = 'logged_in_status'][1] AS login,
    [p.value.string_value FOR p IN event_params IF p.key = 'session_engaged'][1] AS session_engaged,
    [p.value.string_value FOR p IN event_params IF p.key = 'search_term'][1] AS search_term,
    [p.value.string_value FOR p IN event_params IF p.key = 'registration_step'][1] AS form_step,
    [p.value.string_value FOR p IN event_params
     IF p.key = 'registration_existing_cust'][1] AS form_answer,
    user_pseudo_id || ga_session_id AS session_id,
    user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AS in_session,
    event_name IN ('page_view', 'screen_view') AS is_view,
    regexp_extract(page_location, '^[^?#]*') AS join_key,
    CASE WHEN regexp_matches(page_location, 'https?://[^/]')
         THEN regexp_extract(page_location, 'https?://[^/]+([^?#]*)', 1) ELSE '/' END AS page_path,
    [{
        'sku': [p.value.int_value FOR p IN i.item_params IF p.key = 'item_sku'][1],
        'lob': [p.value.string_value FOR p IN i.item_params IF p.key = 'line_of_business'][1],
        'catalog': [p.value.string_value FOR p IN i.item_params IF p.key = 'item_catalog'][1],
        'category': i.item_category, 'variant': i.item_variant,
        'price': i.price, 'quantity': i.quantity
    } FOR i IN items] AS products
FROM web_events
