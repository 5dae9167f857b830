WITH parsed AS (
  SELECT DISTINCT drop_id, line_no, received_at, CAST(f[1] AS BIGINT) AS user_id, f[2] AS gender, TRY_CAST(f[3] AS INTEGER) AS age, TRY_CAST(f[4] AS INTEGER) AS occupation, f[5] AS zipcode
  FROM (SELECT drop_id, line_no, received_at, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g'), '::') AS f FROM feed_lines WHERE feed = 'users.dat')
  WHERE coalesce((len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{1,18}')), false))
SELECT * FROM parsed
