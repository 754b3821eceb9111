-- Matched views of all weeks, with their place in view order, their gap and their session.
WITH placed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY user_id, start_time_view, end_time_view, vsetv_id, duration_view) AS place
    FROM match_views
), gaps AS (
    SELECT *, if(user_id IS NULL, NULL, date_diff(
        'second', lag(start_time_view) OVER (PARTITION BY user_id ORDER BY place), start_time_view
    )) AS time_gap
    FROM placed
)
SELECT *, if(user_id IS NULL, NULL,
             count(*) FILTER (user_id IS NOT NULL AND coalesce(time_gap > 2700, true)) OVER (ORDER BY place) - 1
       ) AS session_id
FROM gaps
