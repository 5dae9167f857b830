WITH user_segment AS (SELECT user_id, CASE WHEN age IS NULL THEN NULL
    WHEN age BETWEEN 1 AND 10 THEN '6-10' WHEN age BETWEEN 11 AND 15 THEN '11-15'
    WHEN age BETWEEN 16 AND 20 THEN '16-20' WHEN age BETWEEN 21 AND 25 THEN '21-25'
    WHEN age BETWEEN 26 AND 30 THEN '26-30' WHEN age BETWEEN 31 AND 35 THEN '31-35'
    WHEN age BETWEEN 36 AND 40 THEN '36-40' WHEN age BETWEEN 41 AND 45 THEN '41-45'
    WHEN age BETWEEN 46 AND 50 THEN '46-50' WHEN age BETWEEN 51 AND 55 THEN '51-55'
    WHEN age BETWEEN 56 AND 60 THEN '56-60' WHEN age BETWEEN 61 AND 65 THEN '61-65'
    WHEN age BETWEEN 66 AND 70 THEN '66-70' ELSE '80-Beyond' END AS age_group FROM users),
genre_rows AS (SELECT movie_id, unnest(string_split(raw_genres, '|')) AS genre FROM movies)
SELECT s.age_group, g.genre, count(*) AS views
FROM ratings r
JOIN user_segment s ON r.user_id = s.user_id
JOIN genre_rows g ON r.movie_id = g.movie_id
GROUP BY s.age_group, g.genre
