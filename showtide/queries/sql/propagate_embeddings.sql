-- The mean of each node's layers 0 to 3, worked out position by position.
WITH RECURSIVE layers AS (
    SELECT 0 AS layer, kind, id, unnest(range(64)) AS at_index, coalesce(unnest(vec), 0) AS value
    FROM (SELECT DISTINCT src_kind AS kind, src_id AS id FROM normalized_adjacency)
    LEFT JOIN usable_vectors USING (kind, id)
    UNION ALL
    SELECT layer + 1, dst_kind, dst_id, at_index, sum(weight * value)
    FROM layers JOIN normalized_adjacency ON kind = src_kind AND id = src_id WHERE layer < 3 GROUP BY ALL
)
SELECT kind, id, list(mean ORDER BY at_index) AS vec
FROM (SELECT kind, id, at_index, sum(value) / 4 AS mean FROM layers GROUP BY ALL) GROUP BY ALL
