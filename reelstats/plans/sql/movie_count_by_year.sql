SELECT nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') AS year, count(*) AS movie_count
FROM movies
GROUP BY 1
ORDER BY year NULLS FIRST
