WITH RECURSIVE listed AS (
  SELECT DISTINCT movie_id, nullif(regexp_extract(raw_title, '\(([0-9]{4})\)\s*$', 1), '') AS year,
    lower(trim(regexp_replace(regexp_replace(raw_title, '\s*\([0-9]{4}\)\s*$', ''), '\s+', ' ', 'g'))) AS title
  FROM movies),
pairs AS (
  SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM listed a JOIN listed b ON a.year = b.year AND a.title = b.title WHERE a.title <> ''),
reach AS (
  SELECT a AS movie_id, b AS other FROM pairs
  UNION
  SELECT r.movie_id, p.b FROM reach r JOIN pairs p ON r.other = p.a)
SELECT m.movie_id, coalesce(min(other), m.movie_id) AS film_id
FROM (SELECT DISTINCT movie_id FROM movies) m LEFT JOIN reach r ON r.movie_id = m.movie_id
GROUP BY m.movie_id
