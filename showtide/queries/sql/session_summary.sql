-- Each session's span, size and viewing time.
SELECT session_id, user_id, min(start_time_view) AS session_start, max(end_time_view) AS session_end,
       count(*) AS views, count(DISTINCT tv_show_id) AS shows, count(DISTINCT vsetv_id) AS channels,
       sum(duration_view)::BIGINT AS watched_seconds, count(DISTINCT split) = 2 AS crosses_split
FROM sessionize_and_split WHERE session_id IS NOT NULL GROUP BY ALL
