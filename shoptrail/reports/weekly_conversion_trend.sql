-- Weekly rates per market and segment, beside those of the weeks before.
WITH cells AS (
    UNPIVOT (SELECT date, market_id, COLUMNS('_sessions$') FROM funnel_kpis_wide)
    ON COLUMNS('_sessions$') INTO NAME metric VALUE n
), weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, market_id, segment,
           sum(n) FILTER (metric = segment || '_sessions')::BIGINT AS sessions,
           sum(n) FILTER (metric = segment || '_atc_sessions')::BIGINT AS atc_sessions,
           sum(n) FILTER (metric = segment || '_purchase_sessions')::BIGINT AS purchase_sessions
    FROM (SELECT *, regexp_extract(metric, 'logged_in|[a-z]+') AS segment FROM cells)
    GROUP BY ALL HAVING sessions > 0
)
SELECT *, atc_sessions / sessions AS atc_rate, purchase_sessions / sessions AS purchase_rate,
       (SELECT p.purchase_sessions / p.sessions FROM weeks p
        WHERE p.market_id = w.market_id AND p.segment = w.segment
          AND w.week_start - p.week_start = 7) AS previous_purchase_rate,
       (SELECT sum(p.purchase_sessions) / sum(p.sessions) FROM weeks p
        WHERE p.market_id = w.market_id AND p.segment = w.segment
          AND w.week_start - p.week_start BETWEEN 0 AND 21) AS four_week_purchase_rate
FROM weeks w
