-- Each show's tidied genres, people and category.
SELECT tv_show_id, list_sort(list_distinct(tidy_genres)) AS genres, tidy_genres[1] AS primary_genre, people, category
FROM (SELECT tv_show_id, [lower(trim(x, ' ')) FOR x IN coalesce(genres, []) IF trim(x, ' ') <> ''] AS tidy_genres,
             list_distinct([lower(trim(x, ' ')) FOR x IN list_append(coalesce(actors, []), director)
                            IF trim(x, ' ') <> '']) AS people,
             nullif(lower(trim(category, ' ')), '') AS category
      FROM show_catalog)
