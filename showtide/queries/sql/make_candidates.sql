-- The lists of five sources merged by reciprocal rank.
WITH by_audience AS (
    SELECT user_id, tv_show_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, tv_show_id) AS place
    FROM (SELECT user_id, neighbor_id AS tv_show_id, sum(weight * similarity) AS score
          FROM interaction_matrix JOIN item_neighbors USING (tv_show_id) GROUP BY user_id, neighbor_id)
    ANTI JOIN interaction_matrix USING (user_id, tv_show_id)
), offers AS (
    SELECT * FROM by_audience
    UNION ALL SELECT user_id, tv_show_id, rank FROM toppop_scores, (SELECT DISTINCT user_id FROM interaction_matrix)
    UNION ALL SELECT user_id, tv_show_id, rank FROM markov_candidates
    UNION ALL SELECT user_id, tv_show_id, rank FROM tfidf_candidates
    UNION ALL SELECT user_id, tv_show_id, rank FROM profile_candidates
)
SELECT user_id, tv_show_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, tv_show_id)::INTEGER AS rank,
       score, sources
FROM (SELECT user_id, tv_show_id, sum(1 / (60 + place)) AS score, count(*)::INTEGER AS sources
      FROM offers WHERE place <= 100 GROUP BY ALL)
QUALIFY rank <= 300
