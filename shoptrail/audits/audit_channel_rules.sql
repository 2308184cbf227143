-- What each distinct channel rule matches, alone and together with others.
WITH rules AS MATERIALIZED (
    SELECT *, row_number() OVER () AS rule_no
    FROM (SELECT *, count(*) AS copies FROM channel_mapping GROUP BY ALL)
), hits AS (
    SELECT rule_no, event_no, user_pseudo_id, count(*) OVER (PARTITION BY event_no) AS rules_hit
    FROM (SELECT source, medium, user_pseudo_id, row_number() OVER () AS event_no
          FROM flat_events WHERE shard_day IS NOT NULL)
    JOIN rules
    ON regexp_matches(lower(medium), medium_pattern) AND regexp_matches(lower(source), source_pattern)
)
SELECT medium_pattern, source_pattern, channel_group, copies, count(event_no) AS matched_events,
       count(DISTINCT user_pseudo_id) AS matched_users, count(*) FILTER (rules_hit > 1) AS shared_events
FROM rules LEFT JOIN hits USING (rule_no) GROUP BY ALL
