-- Each source's mean accuracy, diversity and catalogue coverage.
SELECT source, coalesce(judged, 0) AS users, map_at_5, recall_at_5, ndcg_at_5, diversity, coverage
FROM catalog_coverage
LEFT JOIN (SELECT source, count(*) AS judged, avg(average_precision) AS map_at_5, avg(recall) AS recall_at_5,
                  avg(ndcg) AS ndcg_at_5
           FROM user_ranking_metrics GROUP BY ALL) USING (source)
LEFT JOIN (SELECT source, avg(diversity) AS diversity FROM intra_list_diversity GROUP BY ALL) USING (source)
