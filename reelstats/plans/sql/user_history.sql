WITH parsed AS (
  SELECT DISTINCT drop_id, line_no, received_at, CAST(f[1] AS BIGINT) AS user_id, f[2] AS gender, TRY_CAST(f[3] AS INTEGER) AS age, TRY_CAST(f[4] AS INTEGER) AS occupation, f[5] AS zipcode
  FROM (SELECT drop_id, line_no, received_at, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g'), '::') AS f FROM feed_lines WHERE feed = 'users.dat')
  WHERE coalesce((len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{1,18}')), false)),
versions AS (
  SELECT user_id, gender, age, occupation, zipcode, received_at FROM parsed
  QUALIFY row_number() OVER (PARTITION BY user_id, received_at ORDER BY drop_id DESC, line_no DESC) = 1
  UNION ALL
  SELECT user_id, gender, age, occupation, zipcode, NULL FROM users),
changes AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY user_id ORDER BY received_at NULLS FIRST)
  QUALIFY row_number() OVER w = 1
    OR (gender IS DISTINCT FROM lag(gender) OVER w) OR (age IS DISTINCT FROM lag(age) OVER w)
    OR (occupation IS DISTINCT FROM lag(occupation) OVER w) OR (zipcode IS DISTINCT FROM lag(zipcode) OVER w))
SELECT user_id, gender, age, occupation, zipcode, received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at NULLS FIRST) AS valid_to
FROM changes
