-- What readers find after an old run, a new run stopped between its tables, and its restart.
WITH report_rows AS (
    SELECT last_day, date,
           coalesce(COLUMNS(['market_id', 'priority_region', 'line_of_business', 'item_catalog',
                             'product_class', 'super_class', 'item_sku']), '(not set)'),
           count(*) AS fact_rows, count(session_id) AS fact_sessions,
           count(DISTINCT session_id) AS report_sessions
    FROM session_days WHERE first_day = DATE '2025-06-01' GROUP BY ALL
), stages(stage, table_name, last_day) AS (
    VALUES ('first_run', 'session_facts', DATE '2026-02-28'),
           ('first_run', 'funnel_kpis_wide', DATE '2026-02-28'),
           ('stopped', 'session_facts', DATE '2026-04-01'),
           ('stopped', 'funnel_kpis_wide', DATE '2026-02-28'),
           ('restarted', 'session_facts', DATE '2026-04-01'),
           ('restarted', 'funnel_kpis_wide', DATE '2026-04-01')
)
SELECT stage, table_name,
       coalesce(if(table_name = 'session_facts', sum(fact_rows), count(date)), 0)::BIGINT AS row_count,
       max(date) AS latest_date,
       coalesce(if(table_name = 'session_facts', sum(fact_sessions), sum(report_sessions)), 0)::BIGINT
           AS sessions
FROM stages LEFT JOIN report_rows USING (last_day) GROUP BY stage, table_name
