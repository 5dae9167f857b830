SELECT movie_id, raw_title
FROM movies
WHERE NOT regexp_matches(raw_title, '(?s)^.*\S \([0-9]{4}\)$')
