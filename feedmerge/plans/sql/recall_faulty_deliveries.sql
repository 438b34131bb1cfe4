-- The catalogue without the audience snapshots of March 2025.
WITH audience_ratings AS (
  SELECT * FROM main.audience_ratings
  WHERE (snapshot_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31') IS NOT TRUE
), {feeds}, {resolve keyed catalogue}
SELECT title, year, critic_score_pct, top_critic_score, total_critic_reviews, audience_avg_score, total_audience_ratings,
       domestic_gross_usd, international_gross_usd, production_budget_usd, marketing_spend_usd, worldwide_gross_usd, roi
FROM catalogue
