-- The 100 unseen shows closest to the weighted mean of each user's unit text vectors.
WITH parts AS (
    SELECT user_id, unnest(range(384)) AS at_index, weight / sqrt(list_dot_product(vec, vec)) AS factor,
           unnest(vec) AS value
    FROM interaction_matrix JOIN usable_vectors ON kind = 'text' AND id = tv_show_id
), profiles AS (
    SELECT user_id, list(total ORDER BY at_index) AS profile
    FROM (SELECT user_id, at_index, sum(factor * value) AS total FROM parts GROUP BY ALL)
    GROUP BY user_id HAVING bool_or(total <> 0)
)
SELECT user_id, tv_show_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, tv_show_id)::INTEGER AS rank, score
FROM (SELECT user_id, id AS tv_show_id, list_cosine_similarity(profile, vec) AS score
      FROM profiles JOIN usable_vectors ON kind = 'text')
ANTI JOIN interaction_matrix USING (user_id, tv_show_id)
QUALIFY rank <= 100
