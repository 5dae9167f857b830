WITH timed AS (
  SELECT user_id, CASE WHEN epoch_s BETWEEN 1 AND 253402300799 THEN epoch_s
                       WHEN epoch_s > 0 AND epoch_s // 1000 <= 253402300799 THEN epoch_s // 1000 END AS s
  FROM ratings WHERE user_id IS NOT NULL),
months AS (SELECT DISTINCT user_id, date_trunc('month', DATE '1970-01-01' + CAST(s // 86400 AS INTEGER)) AS month FROM timed WHERE s IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after,
  count(*) AS users, count(*) / any_value(n) AS share
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
