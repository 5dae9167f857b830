SELECT DISTINCT unnest(string_split(raw_genres, '|')) AS line
FROM movies
