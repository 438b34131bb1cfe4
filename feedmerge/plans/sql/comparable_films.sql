-- The ten films of the same year with the nearest budgets, from all pairs of a year.
WITH {feeds}, {resolve keyed catalogue}, films AS (
  SELECT norm_title, year, production_budget_usd AS budget, roi FROM catalogue
  WHERE title IS NOT NULL AND year IS NOT NULL AND production_budget_usd > 0
), ranked AS (
  SELECT a.norm_title, a.year,
         row_number() OVER (PARTITION BY a.norm_title, a.year ORDER BY abs(a.budget - b.budget), b.budget, encode(b.norm_title)) AS rank,
         b.norm_title AS title, b.budget, b.roi
  FROM films a JOIN films b ON a.year = b.year AND a.norm_title <> b.norm_title
)
SELECT norm_title, year, rank, title, budget, roi FROM ranked WHERE rank <= 10
