SELECT movie_id, count(*) AS row_count,
  count(DISTINCT {'t': raw_title, 'g': raw_genres}) AS distinct_lines
FROM movies
GROUP BY movie_id
HAVING count(*) >= 2
