-- Each view with the airing it overlaps most. Copies of a view tie for first place, so they all stay.
SELECT user_id, tv_show_id, vsetv_id, start_time_view, end_time_view, duration_view, overlap_s
FROM view_airing_overlaps
QUALIFY rank() OVER (PARTITION BY vsetv_id, start_time_view, end_time_view
                     ORDER BY overlap_s DESC, airing_start, airing_end DESC, tv_show_id) = 1
