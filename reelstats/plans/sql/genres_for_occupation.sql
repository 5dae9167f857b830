WITH occupation_names(code, occupation_name) AS (VALUES (0, 'other'), (1, 'academic/educator'), (2, 'artist'), (3, 'clerical/admin'), (4, 'college/grad student'), (5, 'customer service'), (6, 'doctor/health care'), (7, 'executive/managerial'), (8, 'farmer'), (9, 'homemaker'), (10, 'K-12 student'), (11, 'lawyer'), (12, 'programmer'), (13, 'retired'), (14, 'sales/marketing'), (15, 'scientist'), (16, 'self-employed'), (17, 'technician/engineer'), (18, 'tradesman/craftsman'), (19, 'unemployed'), (20, 'writer')),
user_segment AS (
  SELECT u.user_id, o.occupation_name FROM users u LEFT JOIN occupation_names o ON u.occupation = o.code),
genre_rows AS (SELECT movie_id, unnest(string_split(raw_genres, '|')) AS genre FROM movies)
SELECT g.genre, count(*) AS views
FROM ratings r
JOIN user_segment s ON r.user_id = s.user_id
JOIN genre_rows g ON r.movie_id = g.movie_id
WHERE s.occupation_name = 'programmer'
GROUP BY g.genre
