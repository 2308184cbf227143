-- Shop events that have a time and belong to a session.
SELECT * FROM shop_events WHERE in_session AND event_timestamp IS NOT NULL
