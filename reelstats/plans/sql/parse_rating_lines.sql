WITH parsed AS (
  SELECT DISTINCT drop_id, line_no, received_at, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS INTEGER) AS rating, CAST(f[4] AS BIGINT) AS epoch_s
  FROM (SELECT drop_id, line_no, received_at, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g'), '::') AS f FROM feed_lines WHERE feed = 'ratings.dat')
  WHERE coalesce((len(f) = 4 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[0-9]{1,18}'))) AND TRY_CAST(f[3] AS BIGINT) BETWEEN 1 AND 5), false))
SELECT * FROM parsed
