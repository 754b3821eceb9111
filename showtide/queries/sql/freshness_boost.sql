-- The pool with a lift that fades with the days to a show's first airing in the test weeks.
WITH boosts AS (
    SELECT tv_show_id, 0.1 * exp(-date_diff('second', TIMESTAMP '2020-07-27', min(moment)) / 86400 / 3) AS lift
    FROM schedule_31_42 JOIN readable_times ON text = start_time
    WHERE channel_id IS NOT NULL AND duration IS NOT NULL AND tv_show_id <> 0 AND moment >= TIMESTAMP '2020-07-27'
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(boosted_score, 6) DESC, tv_show_id)::INTEGER AS rank
FROM (SELECT user_id, tv_show_id, score / max(score) OVER (PARTITION BY user_id) AS relevance,
             coalesce(lift, 0) AS boost, relevance + boost AS boosted_score
      FROM pool_candidates LEFT JOIN boosts USING (tv_show_id))
