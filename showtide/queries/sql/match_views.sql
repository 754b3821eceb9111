-- The views that are credited to a show.
SELECT * FROM labelled_views WHERE tv_show_id IS NOT NULL
