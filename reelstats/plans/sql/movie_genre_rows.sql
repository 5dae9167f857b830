SELECT movie_id, unnest(string_split(raw_genres, '|')) AS genre
FROM movies
