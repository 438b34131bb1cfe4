-- Normalised titles held for two or more release years.
WITH {feeds}, {resolve keyed catalog}
SELECT norm_title, count(*)::INTEGER AS year_count, list(year ORDER BY year) AS years
FROM catalog WHERE norm_title IS NOT NULL AND year IS NOT NULL
GROUP BY norm_title HAVING count(*) >= 2
