-- The five most popular shows under each decay.
SELECT alpha_days, rank, tv_show_id, popularity_score FROM decayed_popularity WHERE rank <= 5
