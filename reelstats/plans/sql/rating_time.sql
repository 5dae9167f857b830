SELECT user_id, movie_id, rating, to_timestamp(epoch_s) AS rated_at
FROM ratings
