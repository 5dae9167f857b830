SELECT genre, count(*) AS movie_count
FROM (SELECT unnest(string_split(raw_genres, '|')) AS genre FROM movies)
GROUP BY genre
ORDER BY movie_count DESC, genre
