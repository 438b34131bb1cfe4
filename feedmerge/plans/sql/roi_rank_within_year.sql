-- Top five films by ROI per release year (ties by title, NULL title last).
WITH {feeds}, {resolve keyed catalog}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY roi DESC, title ASC NULLS LAST) AS rank
  FROM catalog WHERE year IS NOT NULL AND roi IS NOT NULL
)
SELECT year, rank::INTEGER AS rank, title, roi, worldwide_gross_usd, production_budget_usd FROM ranked WHERE rank <= 5
