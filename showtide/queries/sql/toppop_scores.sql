-- All shows ranked under the usual decay.
SELECT tv_show_id, popularity_score, rank FROM decayed_popularity WHERE alpha_days = 15
