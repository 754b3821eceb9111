-- Each user's mean loss over all triples of a watched show and another offered one.
WITH scored AS MATERIALIZED (
    SELECT user_id, seen, list_dot_product(u.vec, s.vec) AS score, list_dot_product(u.vec, u.vec) AS user_square,
           list_dot_product(s.vec, s.vec) AS show_square
    FROM (SELECT user_id, tv_show_id, weight IS NOT NULL AS seen
          FROM interaction_matrix
          FULL JOIN (SELECT DISTINCT user_id, tv_show_id FROM candidate_feed) USING (user_id, tv_show_id))
    JOIN usable_vectors u ON u.kind = 'user' AND u.id = user_id
    JOIN usable_vectors s ON s.kind = 'show' AND s.id = tv_show_id
)
SELECT user_id, count(*) AS triples,
       avg(greatest(n.score - p.score, 0) + ln(1 + exp(-abs(n.score - p.score)))
           + 0.0001 * (p.user_square + p.show_square + n.show_square)) AS loss
FROM scored p JOIN scored n USING (user_id) WHERE p.seen AND NOT n.seen GROUP BY user_id
