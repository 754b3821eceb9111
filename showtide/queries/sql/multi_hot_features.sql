-- Genres and categories numbered in code point order.
WITH vocabulary AS (
    SELECT list_sort(list_distinct(flatten(list(genres)))) AS all_genres,
           list_sort(list_distinct(list(category))) AS all_categories
    FROM show_labels
)
SELECT tv_show_id, genres, category, [(list_position(all_genres, x) - 1)::INTEGER FOR x IN genres] AS genre_idx,
       (list_position(all_categories, category) - 1)::INTEGER AS category_idx
FROM show_labels, vocabulary
