WITH zip_ordered AS (SELECT zip, state, row_number() OVER () AS pos FROM zip_codes)
SELECT zip, first(state ORDER BY pos) AS state
FROM zip_ordered GROUP BY zip
