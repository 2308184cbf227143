-- Every reported form event with its step number and cleaned answer.
SELECT user_pseudo_id, ga_session_id, event_timestamp,
       if(completes, 5, coalesce(list_position(
           ['pageview', 'user info', 'country dropdown', 'existing customer'], step), 0)) AS step,
       answer
FROM form_events WHERE shard_day BETWEEN DATE '2025-06-01' AND DATE '2026-04-01'
