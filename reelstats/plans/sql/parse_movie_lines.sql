WITH parsed AS (
  SELECT DISTINCT drop_id, line_no, received_at, CAST(f[1] AS BIGINT) AS movie_id, f[2] AS raw_title, f[3] AS raw_genres
  FROM (SELECT drop_id, line_no, received_at, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g'), '::') AS f FROM feed_lines WHERE feed = 'movies.dat')
  WHERE coalesce((len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,18}') AND length(f[2]) > 0), false))
SELECT * FROM parsed
