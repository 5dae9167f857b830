SELECT r.movie_id, r.rating, count(*) AS ratings
FROM ratings r
WHERE r.rating IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM movies)
GROUP BY r.movie_id, r.rating
