-- Fact rows whose own events hold no value of a dimension, or several.
WITH seen AS (
    SELECT shard_day, user_pseudo_id, session_id,
           unnest(['market_id', 'priority_region', 'line_of_business', 'item_catalog',
                   'product_class', 'super_class', 'item_sku']) AS dimension,
           unnest([market_id, priority_region, p.lob, p.catalog,
                   p.category, p.variant, p.sku::VARCHAR]) AS held
    FROM (SELECT *, unnest(list_append(products, NULL)) AS p FROM fact_events)
)
SELECT date_trunc('month', shard_day)::DATE AS report_month, dimension, count(*) AS fact_rows,
       count(*) FILTER (n = 0) AS missing_rows, count(*) FILTER (n > 1) AS mixed_rows,
       mixed_rows / nullif(fact_rows - missing_rows, 0) AS mixed_share
FROM (SELECT * EXCLUDE (held), count(DISTINCT held) AS n FROM seen GROUP BY ALL)
GROUP BY report_month, dimension
