-- Each user's train shows in view order.
SELECT user_id, list(tv_show_id ORDER BY place) AS shows, count(*) AS views,
       count(DISTINCT tv_show_id) AS distinct_shows
FROM train_views WHERE user_id IS NOT NULL GROUP BY ALL
