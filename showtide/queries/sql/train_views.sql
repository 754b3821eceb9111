-- The views of the train weeks.
SELECT * FROM numbered_sessions WHERE week(start_time_view) BETWEEN 11 AND 24
