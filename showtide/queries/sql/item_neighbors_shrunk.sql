-- Each show's 200 nearest shows by damped audience cosine.
SELECT tv_show_id, neighbor_id, rank, similarity, common_users FROM neighbors_by_shrink WHERE shrink = 100
