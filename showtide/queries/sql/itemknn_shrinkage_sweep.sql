-- MAP at 5 and recall at 50 of the neighbour lists under each shrinkage.
WITH cases AS (
    SELECT user_id, count(*) AS relevant, unnest([0, 50, 100, 200]) AS shrink FROM validation_truth GROUP BY user_id
), hits AS (
    SELECT shrink, user_id, rank, row_number() OVER (PARTITION BY shrink, user_id ORDER BY rank) AS so_far
    FROM neighbor_lists_by_shrink SEMI JOIN validation_truth USING (user_id, tv_show_id)
), per_user AS (
    SELECT shrink, user_id, coalesce(sum(so_far / rank) FILTER (rank <= 5), 0) / least(relevant, 5) AS precision_at_5,
           count(rank) / relevant AS recall
    FROM cases LEFT JOIN hits USING (shrink, user_id) GROUP BY shrink, user_id, relevant
)
SELECT shrink, count(user_id) AS users, avg(precision_at_5) AS map_at_5, avg(recall) AS recall_at_50
FROM (SELECT unnest([0, 50, 100, 200]) AS shrink) LEFT JOIN per_user USING (shrink) GROUP BY shrink
