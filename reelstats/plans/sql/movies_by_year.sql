SELECT DISTINCT movie_id, regexp_replace(raw_title, '\s*\([0-9]{4}\)\s*$', '') AS title
FROM movies
WHERE nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') = '1995'
