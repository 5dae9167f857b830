WITH zip_ordered AS (SELECT zip, state, row_number() OVER () AS pos FROM zip_codes),
zip_lookup AS (SELECT zip, first(state ORDER BY pos) AS state FROM zip_ordered GROUP BY zip),
user_states AS (
  SELECT u.user_id, coalesce(nullif(z.state, ''), 'None') AS state
  FROM users u LEFT JOIN zip_lookup z ON u.zipcode = z.zip),
occupation_names(code, occupation_name) AS (VALUES (0, 'other'), (1, 'academic/educator'), (2, 'artist'), (3, 'clerical/admin'), (4, 'college/grad student'), (5, 'customer service'), (6, 'doctor/health care'), (7, 'executive/managerial'), (8, 'farmer'), (9, 'homemaker'), (10, 'K-12 student'), (11, 'lawyer'), (12, 'programmer'), (13, 'retired'), (14, 'sales/marketing'), (15, 'scientist'), (16, 'self-employed'), (17, 'technician/engineer'), (18, 'tradesman/craftsman'), (19, 'unemployed'), (20, 'writer')),
genre_rows AS (SELECT movie_id, unnest(string_split(raw_genres, '|')) AS genre FROM movies),
pairs AS (
  SELECT us.state, o.occupation_name, CASE WHEN u.age IS NULL THEN NULL
    WHEN u.age BETWEEN 1 AND 10 THEN '6-10' WHEN u.age BETWEEN 11 AND 15 THEN '11-15'
    WHEN u.age BETWEEN 16 AND 20 THEN '16-20' WHEN u.age BETWEEN 21 AND 25 THEN '21-25'
    WHEN u.age BETWEEN 26 AND 30 THEN '26-30' WHEN u.age BETWEEN 31 AND 35 THEN '31-35'
    WHEN u.age BETWEEN 36 AND 40 THEN '36-40' WHEN u.age BETWEEN 41 AND 45 THEN '41-45'
    WHEN u.age BETWEEN 46 AND 50 THEN '46-50' WHEN u.age BETWEEN 51 AND 55 THEN '51-55'
    WHEN u.age BETWEEN 56 AND 60 THEN '56-60' WHEN u.age BETWEEN 61 AND 65 THEN '61-65'
    WHEN u.age BETWEEN 66 AND 70 THEN '66-70' ELSE '80-Beyond' END AS age_group, g.genre
  FROM ratings r
  JOIN users u ON r.user_id = u.user_id
  JOIN user_states us ON u.user_id = us.user_id
  LEFT JOIN occupation_names o ON u.occupation = o.code
  JOIN genre_rows g ON r.movie_id = g.movie_id),
dists AS (
  SELECT 'state' AS dimension, state AS segment, genre, count(*) AS views FROM pairs GROUP BY state, genre
  UNION ALL
  SELECT 'occupation', occupation_name, genre, count(*) FROM pairs GROUP BY occupation_name, genre
  UNION ALL
  SELECT 'age_group', age_group, genre, count(*) FROM pairs GROUP BY age_group, genre),
totals AS (
  SELECT CASE dimension WHEN 'state' THEN 'state_genre_distribution'
           WHEN 'occupation' THEN 'occupation_genre_distribution'
           ELSE 'age_genre_distribution' END AS report,
    CAST(sum(views) AS BIGINT) AS total_views,
    count(DISTINCT segment) + max(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) AS segments,
    count(*) AS row_count
  FROM dists GROUP BY dimension)
SELECT report, total_views, CAST(segments AS BIGINT) AS segments, row_count,
  min(total_views) OVER () = max(total_views) OVER () AS consistent
FROM totals
