-- Every view but the first of its session, with up to 100 shows before it.
SELECT user_id, session_id, (row_number() OVER in_order)::INTEGER AS position,
       list(tv_show_id) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS prefix,
       tv_show_id AS next_show_id
FROM train_views WHERE session_id IS NOT NULL
WINDOW in_order AS (PARTITION BY session_id ORDER BY place)
QUALIFY position > 1
