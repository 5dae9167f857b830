WITH zip_ordered AS (SELECT zip, state, row_number() OVER () AS pos FROM zip_codes),
zip_lookup AS (SELECT zip, first(state ORDER BY pos) AS state FROM zip_ordered GROUP BY zip),
user_states AS (
  SELECT u.user_id, coalesce(nullif(z.state, ''), 'None') AS state
  FROM users u LEFT JOIN zip_lookup z ON u.zipcode = z.zip)
SELECT user_id, state FROM user_states
