-- Registration form events with their step and answer in lower case, without outer white space.
SELECT *,
       lower(regexp_replace(form_step, edges, '', 'g')) AS step,
       lower(regexp_replace(form_answer, edges, '', 'g')) AS answer,
       step IN ('registration complete', 'registration_complete') AS completes
FROM (SELECT *, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$' AS edges FROM shop_events)
WHERE event_name = 'registration_step'
