WITH zip_ordered AS (SELECT zip, state, row_number() OVER () AS pos FROM zip_codes),
zip_lookup AS (SELECT zip, first(state ORDER BY pos) AS state FROM zip_ordered GROUP BY zip),
user_states AS (
  SELECT u.user_id, coalesce(nullif(z.state, ''), 'None') AS state
  FROM users u LEFT JOIN zip_lookup z ON u.zipcode = z.zip),
occupation_names(code, occupation_name) AS (VALUES (0, 'other'), (1, 'academic/educator'), (2, 'artist'), (3, 'clerical/admin'), (4, 'college/grad student'), (5, 'customer service'), (6, 'doctor/health care'), (7, 'executive/managerial'), (8, 'farmer'), (9, 'homemaker'), (10, 'K-12 student'), (11, 'lawyer'), (12, 'programmer'), (13, 'retired'), (14, 'sales/marketing'), (15, 'scientist'), (16, 'self-employed'), (17, 'technician/engineer'), (18, 'tradesman/craftsman'), (19, 'unemployed'), (20, 'writer')),
joined AS (
  SELECT r.movie_id, r.rating, u.user_id IS NOT NULL AS known, u.gender,
    CASE WHEN u.age IS NULL THEN NULL
    WHEN u.age BETWEEN 1 AND 10 THEN '1-10' WHEN u.age BETWEEN 11 AND 20 THEN '11-20'
    WHEN u.age BETWEEN 21 AND 30 THEN '21-30' WHEN u.age BETWEEN 31 AND 40 THEN '31-40'
    WHEN u.age BETWEEN 41 AND 50 THEN '41-50' WHEN u.age BETWEEN 51 AND 60 THEN '51-60'
    ELSE '60-Beyond' END AS age_band,
    CASE WHEN u.age IS NULL THEN NULL
    WHEN u.age BETWEEN 1 AND 10 THEN '6-10' WHEN u.age BETWEEN 11 AND 15 THEN '11-15'
    WHEN u.age BETWEEN 16 AND 20 THEN '16-20' WHEN u.age BETWEEN 21 AND 25 THEN '21-25'
    WHEN u.age BETWEEN 26 AND 30 THEN '26-30' WHEN u.age BETWEEN 31 AND 35 THEN '31-35'
    WHEN u.age BETWEEN 36 AND 40 THEN '36-40' WHEN u.age BETWEEN 41 AND 45 THEN '41-45'
    WHEN u.age BETWEEN 46 AND 50 THEN '46-50' WHEN u.age BETWEEN 51 AND 55 THEN '51-55'
    WHEN u.age BETWEEN 56 AND 60 THEN '56-60' WHEN u.age BETWEEN 61 AND 65 THEN '61-65'
    WHEN u.age BETWEEN 66 AND 70 THEN '66-70' ELSE '80-Beyond' END AS age_group,
    o.occupation_name, us.state
  FROM ratings r
  LEFT JOIN users u ON r.user_id = u.user_id
  LEFT JOIN user_states us ON u.user_id = us.user_id
  LEFT JOIN occupation_names o ON u.occupation = o.code)
SELECT 'overall' AS dimension, 'all' AS segment, movie_id, count(*) AS views,
  CAST(sum(rating) AS BIGINT) AS rating_sum, count(rating) AS rating_count
FROM joined GROUP BY movie_id
UNION ALL
SELECT 'gender', CAST(gender AS VARCHAR), movie_id, count(*), CAST(sum(rating) AS BIGINT), count(rating)
FROM joined WHERE known GROUP BY gender, movie_id
UNION ALL
SELECT 'age_band', CAST(age_band AS VARCHAR), movie_id, count(*), CAST(sum(rating) AS BIGINT), count(rating)
FROM joined WHERE known GROUP BY age_band, movie_id
UNION ALL
SELECT 'age_group', CAST(age_group AS VARCHAR), movie_id, count(*), CAST(sum(rating) AS BIGINT), count(rating)
FROM joined WHERE known GROUP BY age_group, movie_id
UNION ALL
SELECT 'occupation', CAST(occupation_name AS VARCHAR), movie_id, count(*), CAST(sum(rating) AS BIGINT), count(rating)
FROM joined WHERE known GROUP BY occupation_name, movie_id
UNION ALL
SELECT 'state', CAST(state AS VARCHAR), movie_id, count(*), CAST(sum(rating) AS BIGINT), count(rating)
FROM joined WHERE known GROUP BY state, movie_id
