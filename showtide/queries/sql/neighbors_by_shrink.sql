-- Each show's 200 nearest shows under four shrinkage settings.
SELECT shrink, tv_show_id, neighbor_id, cosine * common_users / (common_users + shrink) AS similarity, common_users,
       row_number() OVER (PARTITION BY shrink, tv_show_id
                          ORDER BY round(similarity, 6) DESC, neighbor_id)::INTEGER AS rank
FROM (SELECT *, unnest([0, 50, 100, 200]) AS shrink FROM audience_cosines)
QUALIFY rank <= 200
