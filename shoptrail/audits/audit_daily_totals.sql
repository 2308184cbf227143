-- Daily sums of the wide report in the last full month.
SELECT date, sum(overall_sessions)::BIGINT AS total_sessions, sum(overall_users)::BIGINT AS total_users
FROM funnel_kpis_wide WHERE date_trunc('month', date) = DATE '2026-03-01' GROUP BY date
