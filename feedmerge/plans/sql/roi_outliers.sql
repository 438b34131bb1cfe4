-- Films more than four population standard deviations from their year's mean ROI.
WITH {feeds}, {resolve keyed catalog}, films AS (
  SELECT * FROM catalog WHERE year IS NOT NULL AND roi IS NOT NULL
), stats AS (
  SELECT year, avg(roi) AS m, stddev_pop(roi) AS sd FROM films GROUP BY year HAVING count(*) >= 10
)
SELECT title, f.year, roi, (roi - m) / sd AS z
FROM films f JOIN stats s ON f.year = s.year
WHERE sd > 0 AND abs((roi - m) / sd) > 4
