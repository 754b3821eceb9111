-- The counted words and word pairs of each show's description.
SELECT tv_show_id, term, count(*) AS tf
FROM (
    SELECT tv_show_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM (SELECT tv_show_id, regexp_extract_all(lower(concat_ws(
              ' ', title, array_to_string(actors, ' '), director, array_to_string(genres, ' '), category
          )), '[\p{L}\p{Nd}]+') AS words FROM show_catalog)
)
GROUP BY ALL
