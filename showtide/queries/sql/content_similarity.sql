-- Text cosine, genre Jaccard and people overlap of the shows that stand together in some top five.
SELECT show_a, show_b, coalesce(list_cosine_similarity(x.vec, y.vec), 0) AS text_cosine,
       coalesce(len(list_intersect(a.genres, b.genres))
                / nullif(len(list_distinct(a.genres || b.genres)), 0), 0) AS genre_jaccard,
       coalesce(len(list_intersect(a.people, b.people))
                / nullif(least(len(a.people), len(b.people)), 0), 0) AS people_overlap,
       (text_cosine + genre_jaccard + people_overlap) / 3 AS similarity
FROM (SELECT DISTINCT show_a, show_b FROM top_five_pairs)
LEFT JOIN show_labels a ON a.tv_show_id = show_a
LEFT JOIN show_labels b ON b.tv_show_id = show_b
LEFT JOIN usable_vectors x ON x.kind = 'text' AND x.id = show_a
LEFT JOIN usable_vectors y ON y.kind = 'text' AND y.id = show_b
