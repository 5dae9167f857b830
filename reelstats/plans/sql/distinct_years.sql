SELECT DISTINCT nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') AS year
FROM movies
WHERE nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') IS NOT NULL
ORDER BY year
