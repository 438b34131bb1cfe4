-- The twenty films with the most filtered feed rows and their share of all rows.
WITH {feeds}, per AS (
  SELECT norm_title, year, count(*) AS total_rows FROM keyed GROUP BY norm_title, year
)
SELECT row_number() OVER (ORDER BY total_rows DESC, norm_title ASC NULLS FIRST, year ASC NULLS FIRST)::INTEGER AS rank,
       norm_title, year, total_rows, total_rows / (SELECT count(*) FROM keyed) AS share
FROM per ORDER BY total_rows DESC, norm_title ASC NULLS FIRST, year ASC NULLS FIRST LIMIT 20
