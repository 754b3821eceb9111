-- The mean of each show's layers 0 to 2. Entities start from zeros, so a show's layer 1 is zero.
WITH links AS (
    SELECT tv_show_id, entity_idx,
           1 / sqrt(count(*) OVER (PARTITION BY tv_show_id) * count(*) OVER (PARTITION BY entity_idx)) AS weight
    FROM knowledge_graph
), own AS (
    SELECT tv_show_id, unnest(range(64)) AS at_index, coalesce(unnest(vec), 0) AS value
    FROM (SELECT DISTINCT tv_show_id FROM links) LEFT JOIN usable_vectors ON kind = 'show' AND id = tv_show_id
), at_entities AS (
    SELECT entity_idx, at_index, sum(weight * value) AS total FROM links JOIN own USING (tv_show_id) GROUP BY ALL
), returned AS (
    SELECT tv_show_id, at_index, sum(weight * total) AS back FROM links JOIN at_entities USING (entity_idx) GROUP BY ALL
)
SELECT tv_show_id, list((value + back) / 3 ORDER BY at_index) AS vec
FROM own JOIN returned USING (tv_show_id, at_index) GROUP BY ALL
