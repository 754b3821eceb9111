-- The delivered vectors that are complete and not all zero.
SELECT kind, id, vec::DOUBLE[] AS vec
FROM (SELECT 'user' AS kind, user_id AS id, vec, 64 AS dim FROM user_embeddings
      UNION ALL SELECT 'show', tv_show_id, vec, 64 FROM show_embeddings
      UNION ALL SELECT 'text', tv_show_id, vec, 384 FROM show_text_vectors)
WHERE len(vec) = dim AND len([x FOR x IN vec IF isfinite(x)]) = dim AND len([x FOR x IN vec IF x <> 0]) > 0
