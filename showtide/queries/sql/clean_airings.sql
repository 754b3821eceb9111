-- Complete airings of real shows in the two past exports.
SELECT channel_id, tv_show_id, moment AS start_time, duration AS duration_prog,
       moment + to_seconds(duration) AS prog_end
FROM (SELECT * FROM schedule_11_20 UNION ALL BY NAME SELECT * FROM schedule_21_30) exported
JOIN readable_times ON text = exported.start_time
WHERE channel_id IS NOT NULL AND duration IS NOT NULL AND tv_show_id <> 0
