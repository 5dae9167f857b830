WITH movie_titles AS (SELECT movie_id, regexp_replace(raw_title, '\s*\([0-9]{4}\)\s*$', '') AS title, nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') AS year FROM movies),
movie_avg AS (
  SELECT r.movie_id, t.title, t.year, avg(r.rating) AS avg_rating, count(r.rating) AS rating_count
  FROM ratings r JOIN movie_titles t ON r.movie_id = t.movie_id
  GROUP BY r.movie_id, t.title, t.year)
SELECT movie_id, title, year, avg_rating
FROM movie_avg
ORDER BY avg_rating DESC NULLS LAST, movie_id, title, year NULLS FIRST
