-- The show and start of the latest airing begun at each end of a view.
SELECT * EXCLUDE (start_airing_end, end_airing_end) FROM view_end_airings
