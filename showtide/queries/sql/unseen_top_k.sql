-- Each source's 50 best-scored unseen shows per user.
SELECT source, user_id, tv_show_id,
       row_number() OVER (PARTITION BY source, user_id ORDER BY score DESC, tv_show_id)::INTEGER AS rank, score
FROM source_lists ANTI JOIN interaction_matrix USING (user_id, tv_show_id)
WHERE score IS NOT NULL QUALIFY rank <= 50
