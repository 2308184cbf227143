-- Rows, dates and lead metric of the two tables of the on-demand run.
SELECT 'session_facts' AS table_name, count(*) AS row_count, min(date) AS earliest_date,
       max(date) AS latest_date, count(*) FILTER (has_purchase) AS metric_total
FROM session_facts
UNION ALL
SELECT 'funnel_kpis_wide', count(*), min(date), max(date), coalesce(sum(overall_sessions), 0)::BIGINT
FROM funnel_kpis_wide
