-- The followers of the longest known context at the end of each user's last session.
WITH endings AS (
    SELECT user_id, lag(tv_show_id) OVER (PARTITION BY session_id ORDER BY place) AS earlier, tv_show_id AS latest
    FROM train_views WHERE user_id IS NOT NULL QUALIFY place = max(place) OVER (PARTITION BY user_id)
), followers AS (
    SELECT user_id, next_id AS tv_show_id, probability AS score, markov_order
    FROM endings JOIN markov_show_transitions ON prev_id = latest AND (markov_order = 1 OR prev2_id = earlier)
    QUALIFY markov_order = max(markov_order) OVER (PARTITION BY user_id)
)
SELECT user_id, tv_show_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, tv_show_id)::INTEGER AS rank,
       score, markov_order
FROM followers QUALIFY rank <= 100
