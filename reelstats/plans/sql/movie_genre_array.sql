SELECT movie_id, string_split(raw_genres, '|') AS genres
FROM movies
