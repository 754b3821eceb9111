-- Scores, time and content of every pooled candidate.
WITH scores AS (
    SELECT user_id, tv_show_id, map(list(source), list(normalized)) AS by_source FROM normalize_scores GROUP BY ALL
)
SELECT user_id, tv_show_id, score AS pool_score, coalesce(by_source['cf'], 0) AS score_cf,
       coalesce(by_source['session'], 0) AS score_session, coalesce(by_source['content'], 0) AS score_content,
       coalesce(by_source['graph'], 0) AS score_graph, coalesce(by_source['deep'], 0) AS score_deep,
       channel_id, hour_sin, hour_cos, day_of_week, near_airtime, recency,
       coalesce(genre_idx, []) AS genre_idx, category_idx
FROM pool_candidates
JOIN scores USING (user_id, tv_show_id)
JOIN time_features USING (user_id, tv_show_id)
LEFT JOIN multi_hot_features USING (tv_show_id)
