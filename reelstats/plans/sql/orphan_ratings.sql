SELECT 'user' AS kind, r.user_id AS id, count(*) AS ratings
FROM ratings r
WHERE r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY r.user_id
UNION ALL
SELECT 'movie', r.movie_id, count(*)
FROM ratings r
WHERE r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
GROUP BY r.movie_id
