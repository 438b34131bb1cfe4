-- Films per combination of covering feeds, with how many have an ROI.
WITH {feeds}, {resolve keyed catalog}, cover AS (
  SELECT norm_title, year, bool_or(priority = 0) AS has_critic, bool_or(priority = 1) AS has_audience,
         bool_or(priority = 2) AS has_box_office
  FROM keyed GROUP BY norm_title, year
)
SELECT has_critic, has_audience, has_box_office, count(*) AS films, count(c.roi) AS films_with_roi
FROM cover v JOIN catalog c ON v.norm_title IS NOT DISTINCT FROM c.norm_title AND v.year IS NOT DISTINCT FROM c.year
GROUP BY ALL
