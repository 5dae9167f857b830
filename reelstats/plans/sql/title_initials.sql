SELECT DISTINCT substring(title, 1, 1) AS initial
FROM (SELECT regexp_replace(raw_title, '\s*\([0-9]{4}\)\s*$', '') AS title FROM movies)
WHERE length(title) > 0
ORDER BY initial
