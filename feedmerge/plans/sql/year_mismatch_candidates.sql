-- Critic-only films with the same title in another feed one year away.
WITH {feeds}, per AS (
  SELECT norm_title, year, bool_or(priority = 0) AS has_critic, bool_or(priority > 0) AS has_other
  FROM keyed WHERE norm_title IS NOT NULL AND year IS NOT NULL GROUP BY norm_title, year
)
SELECT c.norm_title, c.year AS critic_year, list(DISTINCT o.year ORDER BY o.year) AS other_years
FROM per c JOIN per o ON o.norm_title = c.norm_title AND abs(o.year - c.year) = 1 AND o.has_other
WHERE c.has_critic AND NOT c.has_other
GROUP BY c.norm_title, c.year
