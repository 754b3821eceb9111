-- Smoothed transitions of order 1 and 2 within sessions, between shows and between channels.
WITH steps AS (
    SELECT kind, lag(state, 2) OVER in_order AS two_back, lag(state) OVER in_order AS prev_id, state AS next_id,
           count(DISTINCT state) OVER (PARTITION BY kind) AS states
    FROM (SELECT session_id, place, unnest(['show', 'channel']) AS kind, unnest([tv_show_id, vsetv_id]) AS state
          FROM train_views WHERE session_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY kind, session_id ORDER BY place)
), counts AS (
    SELECT kind, states, markov_order, if(markov_order = 2, two_back, NULL) AS prev2_id, prev_id, next_id,
           count(*) AS transitions
    FROM (SELECT *, unnest([1, 2]) AS markov_order FROM steps)
    WHERE if(markov_order = 2, two_back, prev_id) IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (states), (transitions + 0.001) /
       (sum(transitions) OVER (PARTITION BY kind, markov_order, prev2_id, prev_id) + 0.001 * states) AS probability
FROM counts
