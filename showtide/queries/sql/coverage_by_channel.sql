-- The share of each watched channel's views that found a show.
SELECT vsetv_id, views, matched_views, coalesce(listed, 0) AS airings, matched_views / views AS coverage,
       coverage > 0.70 AS coverage_ok
FROM (SELECT vsetv_id, count(*) AS views, count(tv_show_id) AS matched_views FROM labelled_views GROUP BY ALL)
LEFT JOIN (SELECT channel_id, count(*) AS listed FROM clean_airings GROUP BY ALL) ON vsetv_id = channel_id
