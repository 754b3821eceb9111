-- Each user's 50 best unseen shows by dot product.
SELECT user_id, tv_show_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, tv_show_id)::INTEGER AS rank, score
FROM (SELECT u.id AS user_id, s.id AS tv_show_id, list_dot_product(u.vec, s.vec) AS score
      FROM usable_vectors u JOIN usable_vectors s ON u.kind = 'user' AND s.kind = 'show')
ANTI JOIN interaction_matrix USING (user_id, tv_show_id)
QUALIFY rank <= 50
