-- Each non-NULL corrected field next to the provider catalogue value.
WITH {feeds}, {resolve keyed catalog}, corr AS (
  SELECT *, trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title FROM corrections
), fields AS (
  SELECT correction_id, norm_title, year, corrected_at, 'critic_score_pct' AS field, critic_score_pct::DOUBLE AS v
  FROM corr WHERE critic_score_pct IS NOT NULL
  UNION ALL SELECT correction_id, norm_title, year, corrected_at, 'production_budget_usd', production_budget_usd::DOUBLE
  FROM corr WHERE production_budget_usd IS NOT NULL
  UNION ALL SELECT correction_id, norm_title, year, corrected_at, 'marketing_spend_usd', marketing_spend_usd::DOUBLE
  FROM corr WHERE marketing_spend_usd IS NOT NULL
)
SELECT f.correction_id, f.field,
       CASE f.field WHEN 'critic_score_pct' THEN c.critic_score_pct::DOUBLE
                    WHEN 'production_budget_usd' THEN c.production_budget_usd::DOUBLE
                    ELSE c.marketing_spend_usd::DOUBLE END AS provider_value,
       f.v AS corrected_value,
       EXISTS (SELECT 1 FROM fields g WHERE g.norm_title = f.norm_title AND g.year = f.year AND g.field = f.field
               AND (g.corrected_at > f.corrected_at OR (g.corrected_at = f.corrected_at AND g.correction_id > f.correction_id)))
         AS superseded
FROM fields f LEFT JOIN catalog c ON c.norm_title = f.norm_title AND c.year = f.year
