-- Each show's 100 nearest other shows by text cosine.
SELECT tv_show_id, neighbor_id,
       row_number() OVER (PARTITION BY tv_show_id ORDER BY round(similarity, 6) DESC, neighbor_id)::INTEGER AS rank,
       similarity
FROM (SELECT a.id AS tv_show_id, b.id AS neighbor_id, list_cosine_similarity(a.vec, b.vec) AS similarity
      FROM usable_vectors a JOIN usable_vectors b ON a.kind = 'text' AND b.kind = 'text' AND a.id <> b.id)
QUALIFY rank <= 100
