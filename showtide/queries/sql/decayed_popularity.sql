-- All shows ranked under each of three decays.
SELECT alpha_days, tv_show_id, sum(exp(-age / alpha_days) * ln(1.0 + duration_view)) AS popularity_score,
       row_number() OVER (PARTITION BY alpha_days ORDER BY round(popularity_score, 6) DESC, tv_show_id)::INTEGER AS rank
FROM (SELECT *, date_diff('second', start_time_view, max(start_time_view) OVER ()) / 86400 AS age,
             unnest([7, 15, 30]) AS alpha_days
      FROM train_views)
GROUP BY alpha_days, tv_show_id
