-- Profitability per production budget band.
WITH {feeds}, {resolve keyed catalog}, banded AS (
  SELECT *, CASE WHEN production_budget_usd < 1000000 THEN 'under_1m'
                 WHEN production_budget_usd < 10000000 THEN '1m_10m'
                 WHEN production_budget_usd < 50000000 THEN '10m_50m'
                 WHEN production_budget_usd < 100000000 THEN '50m_100m'
                 ELSE '100m_plus' END AS band
  FROM catalog WHERE production_budget_usd > 0
)
SELECT band, count(*) AS films, count(roi) AS roi_films, count(*) FILTER (WHERE roi > 0) AS profitable,
       avg(roi) AS avg_roi, quantile_cont(roi, 0.5) AS median_roi
FROM banded GROUP BY band
