-- Each user's 50 best unseen shows by plain audience cosine.
SELECT user_id, tv_show_id, rank, score FROM neighbor_lists_by_shrink WHERE shrink = 0
