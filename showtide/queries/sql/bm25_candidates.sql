-- Each user's 100 best unseen shows, through every watched show's 200 nearest by BM25 cosine.
WITH units AS (
    SELECT tv_show_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY tv_show_id)) AS value
    FROM bm25_weights WHERE weight > 0
), closest AS (
    SELECT a.tv_show_id, b.tv_show_id AS neighbor_id, sum(a.value * b.value) AS cosine
    FROM units a JOIN units b ON a.term = b.term AND a.tv_show_id <> b.tv_show_id GROUP BY a.tv_show_id, b.tv_show_id
    QUALIFY row_number() OVER (PARTITION BY a.tv_show_id ORDER BY round(cosine, 6) DESC, neighbor_id) <= 200
)
SELECT user_id, tv_show_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, tv_show_id)::INTEGER AS rank, score
FROM (SELECT user_id, neighbor_id AS tv_show_id, sum(weight * cosine) AS score
      FROM interaction_matrix JOIN closest USING (tv_show_id) GROUP BY user_id, neighbor_id)
ANTI JOIN interaction_matrix USING (user_id, tv_show_id)
QUALIFY rank <= 100
