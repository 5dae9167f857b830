WITH lines AS (SELECT DISTINCT drop_id, line_no, feed, received_at, line FROM feed_lines),
checked AS (
  SELECT *, coalesce(CASE feed WHEN 'ratings.dat' THEN (len(f) = 4 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[0-9]{1,18}'))) AND TRY_CAST(f[3] AS BIGINT) BETWEEN 1 AND 5)
                                WHEN 'movies.dat' THEN (len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,18}') AND length(f[2]) > 0)
                                WHEN 'users.dat' THEN (len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{1,18}')) END, false) AS valid
  FROM (SELECT *, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g'), '::') AS f FROM lines))
SELECT drop_id, any_value(feed) AS feed, min(received_at) AS received_at, count(*) AS lines,
  count(*) FILTER (WHERE valid) AS good_lines, count(*) FILTER (WHERE NOT valid) AS bad_lines
FROM checked GROUP BY drop_id
