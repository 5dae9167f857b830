WITH zip_ordered AS (SELECT zip, state, row_number() OVER () AS pos FROM zip_codes),
zip_lookup AS (SELECT zip, first(state ORDER BY pos) AS state FROM zip_ordered GROUP BY zip),
user_states AS (
  SELECT u.user_id, coalesce(nullif(z.state, ''), 'None') AS state
  FROM users u LEFT JOIN zip_lookup z ON u.zipcode = z.zip),
user_segment AS (SELECT user_id, state FROM user_states),
genre_rows AS (SELECT movie_id, unnest(string_split(raw_genres, '|')) AS genre FROM movies)
SELECT g.genre, count(*) AS views
FROM ratings r
JOIN user_segment s ON r.user_id = s.user_id
JOIN genre_rows g ON r.movie_id = g.movie_id
WHERE s.state = 'NY'
GROUP BY g.genre
