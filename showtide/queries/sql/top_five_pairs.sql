-- The unordered pairs of shows in the first five places of each list.
SELECT source, user_id, a.tv_show_id AS show_a, b.tv_show_id AS show_b, greatest(a.place, b.place) AS later_place
FROM source_lists a JOIN source_lists b USING (source, user_id)
WHERE a.place <= 5 AND b.place <= 5 AND a.tv_show_id < b.tv_show_id
