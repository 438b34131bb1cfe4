-- Catalogue with manual corrections as a feed of priority -1: per film, each
-- corrected field takes its latest correction (ties: smallest value).
WITH {feeds}, corr AS (
  SELECT *, trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title FROM corrections
), corr_feed AS (
  SELECT -1 AS priority, norm_title, year,
    arg_min(title, (-epoch_us(corrected_at), title)) AS title,
    arg_min(critic_score_pct, (-epoch_us(corrected_at), critic_score_pct)) FILTER (WHERE critic_score_pct IS NOT NULL) AS critic_score_pct,
    arg_min(production_budget_usd, (-epoch_us(corrected_at), production_budget_usd)) FILTER (WHERE production_budget_usd IS NOT NULL) AS production_budget_usd,
    arg_min(marketing_spend_usd, (-epoch_us(corrected_at), marketing_spend_usd)) FILTER (WHERE marketing_spend_usd IS NOT NULL) AS marketing_spend_usd
  FROM corr GROUP BY norm_title, year
), with_corr AS (SELECT * FROM keyed UNION ALL BY NAME SELECT * FROM corr_feed), {resolve with_corr catalog}
SELECT * EXCLUDE (norm_title) FROM catalog ORDER BY year NULLS FIRST, title NULLS FIRST
