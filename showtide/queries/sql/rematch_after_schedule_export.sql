-- The views whose show with the first export alone differs from their show with both.
WITH slots AS (
    SELECT channel_id, tv_show_id, moment AS began, moment + to_seconds(duration) AS ended
    FROM schedule_11_20 JOIN readable_times ON text = start_time
    WHERE channel_id IS NOT NULL AND duration IS NOT NULL AND tv_show_id <> 0
    QUALIFY row_number() OVER (PARTITION BY channel_id, moment ORDER BY duration DESC, tv_show_id) = 1
), earlier AS (
    SELECT v.*, a.tv_show_id AS start_show, b.tv_show_id AS end_show,
           if(a.began IS NULL, 0, greatest(0,
              date_diff('second', greatest(start_time_view, a.began), least(end_time_view, a.ended)))) AS at_start,
           if(b.began IS NULL, 0, greatest(0,
              date_diff('second', greatest(start_time_view, b.began), least(end_time_view, b.ended)))) AS at_end
    FROM labelled_views v
    ASOF LEFT JOIN slots a ON v.vsetv_id = a.channel_id AND v.start_time_view >= a.began
    ASOF LEFT JOIN slots b ON v.vsetv_id = b.channel_id AND v.end_time_view >= b.began
)
SELECT user_id, vsetv_id, start_time_view, end_time_view, duration_view,
       CASE WHEN at_end > at_start THEN end_show WHEN at_start > 0 THEN start_show END AS old_show_id,
       tv_show_id AS new_show_id
FROM earlier WHERE old_show_id IS DISTINCT FROM new_show_id
