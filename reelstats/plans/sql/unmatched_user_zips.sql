SELECT u.user_id, u.zipcode,
  EXISTS (SELECT 1 FROM zip_codes z
          WHERE z.zip = substring(regexp_replace(u.zipcode, '^\s+|\s+$', '', 'g'), 1, 5)) AS near_match
FROM users u
WHERE u.zipcode IS NULL OR NOT EXISTS (SELECT 1 FROM zip_codes z WHERE z.zip = u.zipcode)
