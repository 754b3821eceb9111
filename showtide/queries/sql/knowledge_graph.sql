-- The distinct facts about each show, with all nodes numbered by kind and name.
WITH facts AS (
    SELECT DISTINCT tv_show_id, relation, lower(trim(name, ' ')) AS entity
    FROM (SELECT tv_show_id, 'genre' AS relation, unnest(genres) AS name FROM show_catalog
          UNION ALL SELECT tv_show_id, 'actor', unnest(actors) FROM show_catalog
          UNION ALL SELECT tv_show_id, 'director', director FROM show_catalog
          UNION ALL SELECT tv_show_id, 'channel', channel_id::VARCHAR FROM clean_airings)
    WHERE entity <> ''
), nodes AS (
    SELECT *, row_number() OVER (ORDER BY kind, name) - 1 AS idx
    FROM (SELECT relation AS kind, entity AS name FROM facts UNION SELECT 'show', tv_show_id::VARCHAR FROM facts)
)
SELECT facts.*, s.idx AS show_idx, e.idx AS entity_idx
FROM facts
JOIN nodes s ON s.kind = 'show' AND s.name = tv_show_id::VARCHAR
JOIN nodes e ON e.kind = relation AND e.name = entity
