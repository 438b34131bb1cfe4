-- Films added, removed or changed between the catalogues as of the ends of June and December 2025.
WITH {feeds},
in_a AS (SELECT * FROM keyed WHERE received_at <= TIMESTAMPTZ '2025-06-30 23:59:59.999999+00'),
in_b AS (SELECT * FROM keyed WHERE received_at <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'),
{resolve in_a cat_a}, {resolve in_b cat_b}, j AS (
  SELECT coalesce(b.title, a.title) AS title, coalesce(b.year, a.year) AS year,
         a.present AS at_a, b.present AS at_b,
         list_filter([
           CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
           CASE WHEN a.critic_score_pct IS DISTINCT FROM b.critic_score_pct THEN 'critic_score_pct' END,
           CASE WHEN a.top_critic_score IS DISTINCT FROM b.top_critic_score THEN 'top_critic_score' END,
           CASE WHEN a.total_critic_reviews IS DISTINCT FROM b.total_critic_reviews THEN 'total_critic_reviews' END,
           CASE WHEN a.audience_avg_score IS DISTINCT FROM b.audience_avg_score THEN 'audience_avg_score' END,
           CASE WHEN a.total_audience_ratings IS DISTINCT FROM b.total_audience_ratings THEN 'total_audience_ratings' END,
           CASE WHEN a.domestic_gross_usd IS DISTINCT FROM b.domestic_gross_usd THEN 'domestic_gross_usd' END,
           CASE WHEN a.international_gross_usd IS DISTINCT FROM b.international_gross_usd THEN 'international_gross_usd' END,
           CASE WHEN a.production_budget_usd IS DISTINCT FROM b.production_budget_usd THEN 'production_budget_usd' END,
           CASE WHEN a.marketing_spend_usd IS DISTINCT FROM b.marketing_spend_usd THEN 'marketing_spend_usd' END,
           CASE WHEN a.worldwide_gross_usd IS DISTINCT FROM b.worldwide_gross_usd THEN 'worldwide_gross_usd' END,
           CASE WHEN a.roi IS DISTINCT FROM b.roi THEN 'roi' END], lambda x: x IS NOT NULL) AS diff
  FROM (SELECT *, TRUE AS present FROM cat_b) b
  FULL JOIN (SELECT *, TRUE AS present FROM cat_a) a
    ON a.norm_title IS NOT DISTINCT FROM b.norm_title AND a.year IS NOT DISTINCT FROM b.year
)
SELECT title, year,
       CASE WHEN at_a IS NULL THEN 'added' WHEN at_b IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN at_a AND at_b THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE at_a IS NULL OR at_b IS NULL OR len(diff) > 0
