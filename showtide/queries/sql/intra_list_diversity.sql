-- The mean dissimilarity of the pairs in each top five.
SELECT source, user_id, max(later_place)::INTEGER AS shows, avg(1 - similarity) AS diversity
FROM top_five_pairs JOIN content_similarity USING (show_a, show_b) GROUP BY ALL
