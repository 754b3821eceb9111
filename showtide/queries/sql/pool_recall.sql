-- The mean share of a user's validation shows within three depths of the pool.
WITH per_user AS (
    SELECT k, user_id, count(*) AS relevant, count(*) FILTER (rank <= k) AS found
    FROM (SELECT user_id, rank, unnest([5, 100, 300]) AS k
          FROM validation_truth LEFT JOIN pool_candidates USING (user_id, tv_show_id))
    GROUP BY ALL
)
SELECT k, count(user_id) AS users, coalesce(sum(found), 0)::BIGINT AS hits, avg(found / relevant) AS recall,
       coalesce(recall >= 0.8, false) AS target_met
FROM (SELECT unnest([5, 100, 300]) AS k) LEFT JOIN per_user USING (k) GROUP BY k
