-- Every text in the log and the schedules that spells a real time in one of the two layouts.
SELECT text, try_strptime(trim(text, ' '), ['%Y-%m-%d %H:%M:%S', '%d.%m.%Y %H:%M:%S']) AS moment
FROM (SELECT start_time AS text FROM view_log
      UNION SELECT stop_time FROM view_log
      UNION SELECT start_time FROM schedule_11_20
      UNION SELECT start_time FROM schedule_21_30
      UNION SELECT start_time FROM schedule_31_42)
WHERE regexp_full_match(trim(text, ' '), '(\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}) \d\d:\d\d:\d\d') AND year(moment) > 0
