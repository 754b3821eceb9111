-- Average precision, recall and NDCG at five for every source and validation user.
WITH cases AS (
    SELECT * FROM (SELECT DISTINCT source FROM candidate_feed),
                  (SELECT user_id, count(*) AS relevant FROM validation_truth GROUP BY ALL)
), found AS (
    SELECT source, user_id, place, row_number() OVER (PARTITION BY source, user_id ORDER BY place) AS so_far
    FROM source_lists SEMI JOIN validation_truth USING (user_id, tv_show_id) WHERE place <= 5
)
SELECT source, user_id, relevant, count(place)::INTEGER AS hits,
       coalesce(sum(so_far / place), 0) / least(relevant, 5) AS average_precision, hits / relevant AS recall,
       coalesce(sum(1 / log2(place + 1)), 0) / list_sum([1 / log2(i + 2) FOR i IN range(least(relevant, 5))]) AS ndcg
FROM cases LEFT JOIN found USING (source, user_id) GROUP BY source, user_id, relevant
