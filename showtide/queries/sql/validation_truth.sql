-- The distinct shows that each user watched in the validation weeks.
SELECT DISTINCT user_id, tv_show_id FROM match_views
WHERE week(start_time_view) BETWEEN 25 AND 30 AND user_id IS NOT NULL
