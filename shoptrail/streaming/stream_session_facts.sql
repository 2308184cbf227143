-- The streamed facts are exactly those of a full rebuild.
SELECT * FROM session_facts
