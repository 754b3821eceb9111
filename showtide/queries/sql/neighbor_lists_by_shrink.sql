-- Each user's 50 best unseen shows under four shrinkage settings.
SELECT *, row_number() OVER (PARTITION BY shrink, user_id ORDER BY round(score, 6) DESC, tv_show_id)::INTEGER AS rank
FROM (SELECT shrink, user_id, neighbor_id AS tv_show_id, sum(weight * similarity) AS score
      FROM interaction_matrix JOIN neighbors_by_shrink USING (tv_show_id) GROUP BY shrink, user_id, neighbor_id)
ANTI JOIN interaction_matrix USING (user_id, tv_show_id)
QUALIFY rank <= 50
