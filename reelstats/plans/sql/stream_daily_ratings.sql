SELECT CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ratings,
  avg(rating) AS avg_rating
FROM ratings
GROUP BY 1
