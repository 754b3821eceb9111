-- The cosine of every two different shows that share a viewer.
WITH units AS (
    SELECT user_id, tv_show_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY tv_show_id)) AS value
    FROM interaction_matrix
)
SELECT a.tv_show_id, b.tv_show_id AS neighbor_id, sum(a.value * b.value) AS cosine, count(*) AS common_users
FROM units a JOIN units b ON a.user_id = b.user_id AND a.tv_show_id <> b.tv_show_id GROUP BY ALL
