SELECT user_id, age, CASE WHEN age IS NULL THEN NULL
    WHEN age BETWEEN 1 AND 10 THEN '1-10' WHEN age BETWEEN 11 AND 20 THEN '11-20'
    WHEN age BETWEEN 21 AND 30 THEN '21-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
    WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 60 THEN '51-60'
    ELSE '60-Beyond' END AS age_band
FROM users
