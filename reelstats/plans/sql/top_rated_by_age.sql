WITH user_segment AS (SELECT user_id, CASE WHEN age IS NULL THEN NULL
    WHEN age BETWEEN 1 AND 10 THEN '1-10' WHEN age BETWEEN 11 AND 20 THEN '11-20'
    WHEN age BETWEEN 21 AND 30 THEN '21-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
    WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 60 THEN '51-60'
    ELSE '60-Beyond' END AS age_band FROM users),
movie_titles AS (SELECT movie_id, regexp_replace(raw_title, '\s*\([0-9]{4}\)\s*$', '') AS title, nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') AS year FROM movies),
grouped AS (
  SELECT s.age_band, r.movie_id, t.title, avg(r.rating) AS avg_rating
  FROM ratings r
  JOIN user_segment s ON r.user_id = s.user_id
  JOIN movie_titles t ON r.movie_id = t.movie_id
  WHERE s.age_band IN ('1-10', '11-20', '21-30', '31-40', '41-50', '51-60')
  GROUP BY s.age_band, r.movie_id, t.title),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY age_band ORDER BY avg_rating DESC NULLS LAST, movie_id, title) AS rnk
  FROM grouped)
SELECT age_band, CAST(rnk AS INTEGER) AS rank, movie_id, title, avg_rating
FROM ranked WHERE rnk <= 10
