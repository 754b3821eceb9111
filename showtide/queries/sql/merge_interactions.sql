-- Implicit feedback per user and show in the train and validation weeks together.
SELECT user_id, tv_show_id, sum(ln(1.0 + duration_view)) AS weight, count(*) AS views,
       max(start_time_view) AS last_view
FROM match_views WHERE week(start_time_view) BETWEEN 11 AND 30 AND user_id IS NOT NULL GROUP BY ALL
