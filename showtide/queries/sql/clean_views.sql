-- Log rows with two readable times and at least three logged minutes.
SELECT user_id, vsetv_id, began.moment AS start_time_view, ended.moment AS end_time_view, duraton AS duration_view
FROM view_log
JOIN readable_times began ON began.text = start_time
JOIN readable_times ended ON ended.text = stop_time
WHERE duraton >= 180
