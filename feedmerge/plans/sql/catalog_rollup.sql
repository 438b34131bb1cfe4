-- Films, worldwide gross and mean ROI by (decade, year), by decade and overall.
WITH {feeds}, {resolve keyed catalog}, dec AS (
  SELECT *, (year - year % 10)::INTEGER AS decade FROM catalog WHERE year IS NOT NULL
)
SELECT CASE grouping(decade, year) WHEN 0 THEN 'year' WHEN 1 THEN 'decade' ELSE 'all' END AS level,
       decade, year, count(*) AS films, sum(worldwide_gross_usd)::BIGINT AS worldwide_gross_total,
       count(roi) AS roi_films, avg(roi) AS avg_roi
FROM dec GROUP BY ROLLUP (decade, year)
