-- The highest-ROI film of each release year.
WITH {feeds}, {resolve keyed catalog}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY roi DESC, title ASC NULLS LAST) AS pos
  FROM catalog WHERE roi IS NOT NULL AND year IS NOT NULL
)
SELECT year, title, roi, worldwide_gross_usd FROM ranked WHERE pos = 1
