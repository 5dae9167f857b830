SELECT user_id, movie_id, count(*) AS row_count,
  count(DISTINCT {'rating': rating, 'epoch_s': epoch_s}) AS distinct_rows,
  count(DISTINCT rating) AS distinct_ratings,
  min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
FROM ratings
WHERE user_id IS NOT NULL
GROUP BY user_id, movie_id
HAVING count(*) >= 2
