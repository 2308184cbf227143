-- Dates and rows of the wide report.
SELECT min(date) AS earliest_date, max(date) AS latest_date, count(*) AS total_rows,
       count(DISTINCT date) AS distinct_dates
FROM funnel_kpis_wide
