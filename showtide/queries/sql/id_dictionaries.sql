-- Users and shows numbered by id and by first appearance.
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS sorted_idx,
       row_number() OVER (PARTITION BY kind ORDER BY min(place)) - 1 AS first_seen_idx
FROM (SELECT unnest(['user', 'show']) AS kind, unnest([user_id, tv_show_id]) AS id, place
      FROM train_views WHERE user_id IS NOT NULL)
GROUP BY kind, id
