-- Each pooled candidate's next airing and last view, as of the start of validation.
WITH upcoming AS (
    SELECT * FROM clean_airings WHERE start_time >= TIMESTAMP '2020-06-15'
    QUALIFY row_number() OVER (PARTITION BY tv_show_id ORDER BY start_time, channel_id) = 1
), last_views AS (
    SELECT user_id, tv_show_id, max(start_time_view) AS last_view
    FROM train_views WHERE start_time_view < TIMESTAMP '2020-06-15' GROUP BY ALL
)
SELECT user_id, tv_show_id, channel_id, round(sin(2 * pi() * hour(start_time) / 24), 6) AS hour_sin,
       round(cos(2 * pi() * hour(start_time) / 24), 6) AS hour_cos, (isodow(start_time) - 1)::INTEGER AS day_of_week,
       date_diff('second', TIMESTAMP '2020-06-15', start_time) / 86400 AS near_airtime,
       date_diff('second', last_view, TIMESTAMP '2020-06-15') / 86400 AS recency
FROM pool_candidates LEFT JOIN upcoming USING (tv_show_id) LEFT JOIN last_views USING (user_id, tv_show_id)
