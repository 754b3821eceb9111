-- The first five of each pool once the fourth and later shows of a genre are moved to the back.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY over_quota, pool_rank)::INTEGER AS rank,
       tv_show_id, pool_rank, primary_genre, over_quota
FROM (SELECT user_id, tv_show_id, rank AS pool_rank, primary_genre, primary_genre IS NOT NULL
             AND row_number() OVER (PARTITION BY user_id, primary_genre ORDER BY rank) > 3 AS over_quota
      FROM pool_candidates LEFT JOIN show_labels USING (tv_show_id))
QUALIFY rank <= 5
