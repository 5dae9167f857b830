WITH timed AS (
  SELECT user_id, movie_id,
         CASE WHEN epoch_s BETWEEN 1 AND 253402300799 THEN epoch_s * 1000
              WHEN epoch_s > 0 AND epoch_s < 253402300800000 THEN epoch_s END AS ms
  FROM ratings WHERE user_id IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END AS starts
  FROM timed WHERE ms IS NOT NULL),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ms) AS session FROM marked)
SELECT user_id, to_timestamp(min(ms) / 1000.0) AS session_start, to_timestamp(max(ms) / 1000.0) AS session_end,
       count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM numbered GROUP BY user_id, session
