-- Films with an ROI whose cost misses exactly one of budget and marketing.
WITH {feeds}, {resolve keyed catalog}
SELECT title, year, CASE WHEN production_budget_usd IS NULL THEN 'budget' ELSE 'marketing' END AS missing,
       production_budget_usd, marketing_spend_usd, roi
FROM catalog
WHERE roi IS NOT NULL AND (production_budget_usd IS NULL) <> (marketing_spend_usd IS NULL)
