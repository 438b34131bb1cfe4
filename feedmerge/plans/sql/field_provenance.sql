-- For each film and resolved field, the feed that supplied the winning value.
WITH {feeds}, {resolve keyed catalog}, src AS (
  SELECT norm_title, year,
    min(priority) FILTER (WHERE critic_score_pct IS NOT NULL) AS critic_score_pct,
    min(priority) FILTER (WHERE top_critic_score IS NOT NULL) AS top_critic_score,
    min(priority) FILTER (WHERE total_critic_reviews IS NOT NULL) AS total_critic_reviews,
    min(priority) FILTER (WHERE audience_avg_score IS NOT NULL) AS audience_avg_score,
    min(priority) FILTER (WHERE total_audience_ratings IS NOT NULL) AS total_audience_ratings,
    min(priority) FILTER (WHERE domestic_gross_usd IS NOT NULL) AS domestic_gross_usd,
    min(priority) FILTER (WHERE international_gross_usd IS NOT NULL) AS international_gross_usd,
    min(priority) FILTER (WHERE production_budget_usd IS NOT NULL) AS production_budget_usd,
    min(priority) FILTER (WHERE marketing_spend_usd IS NOT NULL) AS marketing_spend_usd
  FROM keyed GROUP BY norm_title, year
), vals AS (
  UNPIVOT (SELECT norm_title, year,
                  critic_score_pct::VARCHAR AS critic_score_pct, top_critic_score::VARCHAR AS top_critic_score,
                  total_critic_reviews::VARCHAR AS total_critic_reviews,
                  audience_avg_score::VARCHAR AS audience_avg_score,
                  total_audience_ratings::VARCHAR AS total_audience_ratings,
                  domestic_gross_usd::VARCHAR AS domestic_gross_usd,
                  international_gross_usd::VARCHAR AS international_gross_usd,
                  production_budget_usd::VARCHAR AS production_budget_usd,
                  marketing_spend_usd::VARCHAR AS marketing_spend_usd FROM catalog)
  ON COLUMNS(* EXCLUDE (norm_title, year)) INTO NAME field VALUE value_text
), srcs AS (
  UNPIVOT src ON COLUMNS(* EXCLUDE (norm_title, year)) INTO NAME field VALUE p
)
SELECT v.norm_title, v.year, v.field, CASE s.p WHEN 0 THEN 'critic' WHEN 1 THEN 'audience' ELSE 'box_office' END AS feed,
       v.value_text
FROM vals v JOIN srcs s ON v.norm_title IS NOT DISTINCT FROM s.norm_title AND v.year IS NOT DISTINCT FROM s.year
  AND v.field = s.field
WHERE v.value_text IS NOT NULL
