-- Each view with the better of its two end airings, or null.
SELECT user_id, CASE WHEN at_end > at_start THEN end_show_id WHEN at_start > 0 THEN start_show_id END AS tv_show_id,
       vsetv_id, start_time_view, end_time_view, duration_view
FROM (
    SELECT *,
           if(start_show_id IS NULL, 0, greatest(0, date_diff(
               'second', greatest(start_time_view, start_airing_time), least(end_time_view, start_airing_end)
           ))) AS at_start,
           if(end_show_id IS NULL, 0, greatest(0, date_diff(
               'second', greatest(start_time_view, end_airing_time), least(end_time_view, end_airing_end)
           ))) AS at_end
    FROM view_end_airings
)
