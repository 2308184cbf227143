-- The channel report with one month under the revised rules and the rest under those in force.
SELECT * EXCLUDE (in_force) FROM channel_totals_by_rules
WHERE in_force = (date_trunc('month', date) IS DISTINCT FROM DATE '2026-03-01')
