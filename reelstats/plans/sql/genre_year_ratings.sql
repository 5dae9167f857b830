WITH year_genres AS (
  SELECT movie_id, nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') AS year,
    unnest(string_split(raw_genres, '|')) AS genre
  FROM movies)
SELECT g.year, g.genre, count(*) AS ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN year_genres g ON r.movie_id = g.movie_id
WHERE g.year IS NOT NULL
GROUP BY g.year, g.genre
