-- Sessions that reach each purchase step after the one before, per day of the first step.
WITH histories AS (
    SELECT list({'at': event_timestamp, 'name': event_name}) AS seen
    FROM timed_session_events GROUP BY user_pseudo_id, ga_session_id
), first_two AS (
    SELECT *, list_min([e.at FOR e IN seen IF e.name = 'add_to_cart' AND e.at >= t1]) AS t2
    FROM (SELECT *, list_min([e.at FOR e IN seen IF e.name = 'view_item']) AS t1 FROM histories)
), all_four AS (
    SELECT *, list_min([e.at FOR e IN seen IF e.name = 'purchase' AND e.at >= t3]) AS t4
    FROM (SELECT *, list_min([e.at FOR e IN seen IF e.name = 'begin_checkout' AND e.at >= t2]) AS t3
          FROM first_two)
), steps AS (
    SELECT make_timestamp(t1)::DATE AS date, unnest([1, 2, 3, 4]) AS step,
           unnest(['view_item', 'add_to_cart', 'begin_checkout', 'purchase']) AS event_name,
           unnest([t1, t2, t3, t4]) AS reached, unnest([NULL, t1, t2, t3]) AS came_from
    FROM all_four WHERE t1 IS NOT NULL
)
SELECT date, step, event_name, count(reached) AS sessions,
       sessions / nullif(count(came_from), 0) AS step_rate, avg(reached - came_from) / 1e6 AS mean_seconds
FROM steps GROUP BY date, step, event_name
