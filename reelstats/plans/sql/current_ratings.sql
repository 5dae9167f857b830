WITH parsed AS (
  SELECT DISTINCT drop_id, line_no, received_at, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS INTEGER) AS rating, CAST(f[4] AS BIGINT) AS epoch_s
  FROM (SELECT drop_id, line_no, received_at, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g'), '::') AS f FROM feed_lines WHERE feed = 'ratings.dat')
  WHERE coalesce((len(f) = 4 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[0-9]{1,18}'))) AND TRY_CAST(f[3] AS BIGINT) BETWEEN 1 AND 5), false)),
candidates AS (
  SELECT user_id, movie_id, rating, epoch_s, 0 AS from_feed, CAST(NULL AS TIMESTAMPTZ) AS received_at,
    CAST(NULL AS BIGINT) AS drop_id, CAST(NULL AS BIGINT) AS line_no
  FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL
  UNION ALL
  SELECT user_id, movie_id, rating, epoch_s, 1, received_at, drop_id, line_no FROM parsed)
SELECT user_id, movie_id, rating, epoch_s
FROM candidates
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
  ORDER BY epoch_s DESC, from_feed DESC, received_at DESC NULLS LAST, drop_id DESC NULLS LAST,
           line_no DESC NULLS LAST, rating DESC) = 1
