-- Brand, category, master category and page type of every URL.
WITH urls AS (
    SELECT page_location AS url, count(*) AS event_count,
           nullif(regexp_extract(page_location, '/categories/([^/]+)/', 1), '') AS slug
    FROM flat_events GROUP BY page_location
), branded AS (
    SELECT url, arg_min(brand_label, rule_order) AS brand
    FROM urls JOIN brand_rules
    ON contains(lower(url), lower(brand_token))
       AND regexp_matches(url, '/categories/.*/' || regexp_escape(brand_token), 'i')
    GROUP BY url
)
SELECT url AS page_location, slug,
       coalesce(brand, if(regexp_matches(url, '/categories/.+/.+', 'i'), 'Non-Brand', NULL)) AS pdp_brand,
       coalesce(category_label, 'Other') AS category_lookup,
       coalesce(master_category,
                if(slug IS NULL, 'Non-Category Page', 'Other Category')) AS master_category,
       if(regexp_matches(url, '/categories/[^/]+/?$'), 'category',
          if(regexp_matches(url, '/categories/.*/.*/?$'),
             nullif(regexp_extract(url, '/categories/.*/([^/]+)/?$', 1), ''), 'Other')) AS page_type,
       event_count
FROM urls LEFT JOIN branded USING (url) LEFT JOIN page_categories USING (slug)
