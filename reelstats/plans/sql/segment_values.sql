SELECT 'genre' AS dimension, genre AS value
FROM (SELECT DISTINCT unnest(string_split(raw_genres, '|')) AS genre FROM movies)
UNION ALL SELECT 'gender', v FROM (VALUES ('M'), ('F')) t(v)
UNION ALL SELECT 'age_band', v FROM (VALUES ('1-10'), ('11-20'), ('21-30'), ('31-40'), ('41-50'), ('51-60')) t(v)
UNION ALL SELECT 'occupation', v FROM (VALUES ('other'), ('academic/educator'), ('artist'), ('clerical/admin'), ('college/grad student'), ('customer service'), ('doctor/health care'), ('executive/managerial'), ('farmer'), ('homemaker'), ('K-12 student'), ('lawyer'), ('programmer'), ('retired'), ('sales/marketing'), ('scientist'), ('self-employed'), ('technician/engineer'), ('tradesman/craftsman'), ('unemployed'), ('writer')) t(v)
UNION ALL SELECT 'state', v FROM (VALUES ('AL'), ('AK'), ('AZ'), ('AR'), ('CA'), ('CO'), ('CT'), ('DE'), ('FL'), ('GA'), ('HI'), ('ID'), ('IL'), ('IN'), ('IA'), ('KS'), ('KY'), ('LA'), ('ME'), ('MD'), ('MA'), ('MI'), ('MN'), ('MS'), ('MO'), ('MT'), ('NE'), ('NV'), ('NH'), ('NJ'), ('NM'), ('NY'), ('NC'), ('ND'), ('OH'), ('OK'), ('OR'), ('PA'), ('RI'), ('SC'), ('SD'), ('TN'), ('TX'), ('UT'), ('VT'), ('VA'), ('WA'), ('WV'), ('WI'), ('WY')) t(v)
