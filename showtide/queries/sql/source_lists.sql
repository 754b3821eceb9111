-- Each source's distinct shows per user, with places that have no holes and the highest finite score.
SELECT source, user_id, tv_show_id, max(score) FILTER (isfinite(score)) AS score,
       row_number() OVER (PARTITION BY source, user_id ORDER BY min(rank), tv_show_id) AS place
FROM candidate_feed GROUP BY source, user_id, tv_show_id
