-- The first 100 places of all sources merged by reciprocal rank. Summed in two parts, the votes add up exactly.
SELECT user_id, tv_show_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, tv_show_id)::INTEGER AS rank,
       score, sources
FROM (SELECT user_id, tv_show_id, sum(coarse) + sum(vote - coarse) AS score, count(*)::INTEGER AS sources
      FROM (SELECT *, 1 / (60 + place) AS vote, vote::FLOAT::DOUBLE AS coarse FROM source_lists WHERE place <= 100)
      GROUP BY ALL)
QUALIFY rank <= 300
