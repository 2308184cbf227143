-- The rows that readers find after each of three runs, and those still held with the run before.
WITH report_rows AS (
    SELECT last_day, date,
           coalesce(COLUMNS(['market_id', 'priority_region', 'line_of_business', 'item_catalog',
                             'product_class', 'super_class', 'item_sku']), '(not set)'),
           count(*) AS fact_rows
    FROM session_days WHERE first_day = DATE '2025-06-01' GROUP BY ALL
), stages(stage, last_day) AS (
    VALUES ('run_1', DATE '2026-03-30'), ('run_2', DATE '2026-03-31'), ('run_3', DATE '2026-04-01'),
           ('purged', DATE '2026-04-01')
), found AS (
    SELECT stage, unnest(['session_facts', 'funnel_kpis_wide']) AS table_name,
           unnest([coalesce(sum(fact_rows), 0), count(date)])::BIGINT AS row_count,
           max(date) AS latest_date
    FROM stages LEFT JOIN report_rows USING (last_day) GROUP BY stage
)
SELECT *, row_count + lag(row_count, 1, 0) OVER runs AS stored_rows
FROM found WINDOW runs AS (PARTITION BY table_name, stage = 'purged' ORDER BY stage)
