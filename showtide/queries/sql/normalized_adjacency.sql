-- Both directions of every watched pair, weighted by views over the root of the two degrees.
SELECT unnest(['user', 'show']) AS src_kind, unnest([user_id, tv_show_id]) AS src_id,
       unnest(['show', 'user']) AS dst_kind, unnest([tv_show_id, user_id]) AS dst_id,
       views / sqrt(sum(views) OVER (PARTITION BY user_id) * sum(views) OVER (PARTITION BY tv_show_id)) AS weight
FROM interaction_matrix
