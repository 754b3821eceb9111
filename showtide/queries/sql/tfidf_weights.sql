-- TF-IDF over the terms of at least five shows, scaled to length 1 per show.
SELECT tv_show_id, term, df, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY tv_show_id)), 0), 0) AS weight
FROM (SELECT tv_show_id, term, count(*) OVER (PARTITION BY term) AS df,
             tf * ln((count(DISTINCT tv_show_id) OVER () + 1) / (df + 1)) AS raw
      FROM show_terms)
WHERE df >= 5
