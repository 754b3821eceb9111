-- The share of the catalogue in any top five of each source.
SELECT source, count(known) AS recommended, count(*) - count(known) AS unknown_shows, total AS catalog_shows,
       coalesce(recommended / nullif(total, 0), 0) AS coverage
FROM (SELECT DISTINCT source, tv_show_id, (SELECT count(*) FROM show_catalog) AS total
      FROM source_lists WHERE place <= 5)
LEFT JOIN (SELECT tv_show_id AS known FROM show_catalog) ON known = tv_show_id
GROUP BY source, total
