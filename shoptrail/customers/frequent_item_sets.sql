-- Frequent pairs and triples of SKUs, found by listing those of every basket.
WITH bought AS (
    SELECT DISTINCT transaction_id AS basket, unnest([p.sku FOR p IN products IF p.sku IS NOT NULL]) AS sku
    FROM shop_events WHERE event_name = 'purchase' AND transaction_id NOT IN ('', '(not set)')
), shares AS (
    SELECT *, count(DISTINCT basket) OVER () AS total, count(*) OVER (PARTITION BY sku) / total AS share
    FROM bought
), pairs AS (
    SELECT basket, a.total, a.sku || ',' || b.sku AS item_skus, 2 AS set_size, b.sku AS last_sku,
           a.share * b.share AS expected
    FROM shares a JOIN shares b USING (basket) WHERE a.sku < b.sku
    QUALIFY count(*) OVER (PARTITION BY a.sku, b.sku) >= 2
), listed AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT basket, pairs.total, item_skus || ',' || sku, 3, sku, expected * share
    FROM pairs JOIN shares USING (basket) WHERE last_sku < sku
)
SELECT item_skus, set_size, count(*) AS baskets, baskets / total / expected AS lift
FROM listed GROUP BY item_skus, set_size, total, expected HAVING baskets >= 2 AND baskets * 1000 >= total
