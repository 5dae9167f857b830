WITH viewed AS (SELECT movie_id, count(*) AS views FROM ratings GROUP BY movie_id),
cut AS (
  SELECT movie_id, views, row_number() OVER (ORDER BY views DESC, movie_id) AS rnk
  FROM viewed QUALIFY rnk <= 10),
titles AS (SELECT DISTINCT movie_id, regexp_replace(raw_title, '\s*\([0-9]{4}\)\s*$', '') AS title FROM movies)
SELECT CAST(c.rnk AS INTEGER) AS rank, c.movie_id, t.title, c.views
FROM cut c JOIN titles t ON c.movie_id = t.movie_id
ORDER BY rank, title
