-- Films with box-office rows only, titled and dated.
WITH {feeds}, {resolve keyed catalog}, counts AS (
  SELECT norm_title, year, count(*) FILTER (WHERE priority = 2) AS box_office_rows,
         count(*) FILTER (WHERE priority < 2) AS other_rows
  FROM keyed GROUP BY norm_title, year
)
SELECT c.norm_title, c.year, c.box_office_rows, k.worldwide_gross_usd, k.roi
FROM counts c JOIN catalog k ON c.norm_title = k.norm_title AND c.year = k.year
WHERE c.box_office_rows > 0 AND c.other_rows = 0
