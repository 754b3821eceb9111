-- BM25 over all terms.
SELECT tv_show_id, term, df,
       ln(1 + (shows - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * size / mean_size)) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY tv_show_id) AS size,
             count(DISTINCT tv_show_id) OVER () AS shows, sum(tf) OVER () / shows AS mean_size
      FROM show_terms)
