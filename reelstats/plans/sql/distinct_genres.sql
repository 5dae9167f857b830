SELECT DISTINCT unnest(string_split(raw_genres, '|')) AS genre
FROM movies
ORDER BY genre
