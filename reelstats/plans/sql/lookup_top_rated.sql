WITH user_segment AS (SELECT user_id, gender FROM users),
movie_titles AS (SELECT movie_id, regexp_replace(raw_title, '\s*\([0-9]{4}\)\s*$', '') AS title, nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') AS year FROM movies),
grouped AS (
  SELECT s.gender, r.movie_id, t.title, avg(r.rating) AS avg_rating
  FROM ratings r
  JOIN user_segment s ON r.user_id = s.user_id
  JOIN movie_titles t ON r.movie_id = t.movie_id
  WHERE s.gender IN ('M', 'F')
  GROUP BY s.gender, r.movie_id, t.title),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC NULLS LAST, movie_id, title) AS rnk
  FROM grouped)
SELECT CAST(rnk AS INTEGER) AS rank, movie_id, title, avg_rating
FROM ranked WHERE rnk <= 10 AND gender = 'F'
ORDER BY rank
