-- The views of the train and validation weeks, with their sessions.
SELECT * EXCLUDE (place), week(start_time_view)::INTEGER AS week, if(week <= 24, 'train', 'val') AS split
FROM numbered_sessions WHERE week BETWEEN 11 AND 30
