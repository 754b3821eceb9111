-- Every view with every distinct airing of its channel that it shares time with.
SELECT v.*, tv_show_id, start_time AS airing_start, prog_end AS airing_end,
       date_diff('second', greatest(start_time_view, start_time), least(end_time_view, prog_end)) AS overlap_s
FROM clean_views v
JOIN (SELECT DISTINCT * FROM clean_airings)
  ON vsetv_id = channel_id AND start_time < end_time_view AND start_time_view < prog_end
WHERE overlap_s > 0
