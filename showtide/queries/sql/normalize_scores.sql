-- Each list's scores scaled to run from 0 to 1.
SELECT source, user_id, tv_show_id, score,
       CASE WHEN high > low THEN (score - low) / (high - low) WHEN score IS NOT NULL THEN 1 END AS normalized
FROM (SELECT *, min(score) OVER own_list AS low, max(score) OVER own_list AS high
      FROM source_lists WINDOW own_list AS (PARTITION BY source, user_id))
