WITH genre_titles AS (
  SELECT movie_id, regexp_replace(raw_title, '\s*\([0-9]{4}\)\s*$', '') AS title, unnest(string_split(raw_genres, '|')) AS genre FROM movies),
grouped AS (
  SELECT g.genre, r.movie_id, g.title, count(r.user_id) AS views
  FROM ratings r JOIN genre_titles g ON r.movie_id = g.movie_id
  GROUP BY g.genre, r.movie_id, g.title),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY views DESC NULLS LAST, movie_id, title) AS rnk
  FROM grouped)
SELECT CAST(rnk AS INTEGER) AS rank, movie_id, title, views
FROM ranked WHERE rnk <= 10 AND genre = 'Drama'
ORDER BY rank
