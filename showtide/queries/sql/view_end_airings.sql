-- Each view with the latest airing begun at its start and at its end.
WITH slots AS (
    SELECT * FROM clean_airings
    QUALIFY row_number() OVER (PARTITION BY channel_id, start_time ORDER BY duration_prog DESC, tv_show_id) = 1
)
SELECT v.*, a.tv_show_id AS start_show_id, a.start_time AS start_airing_time, a.prog_end AS start_airing_end,
       b.tv_show_id AS end_show_id, b.start_time AS end_airing_time, b.prog_end AS end_airing_end
FROM clean_views v
ASOF LEFT JOIN slots a ON v.vsetv_id = a.channel_id AND v.start_time_view >= a.start_time
ASOF LEFT JOIN slots b ON v.vsetv_id = b.channel_id AND v.end_time_view >= b.start_time
