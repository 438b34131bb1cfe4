-- The catalogue over feed rows without impossible values and with repaired years.
WITH delivered AS (
  SELECT 0 AS priority, movie_title AS title, release_year AS year, true AS needs_year,
         CASE WHEN critic_score_percentage BETWEEN 0 AND 100 THEN critic_score_percentage END AS critic_score_pct,
         CASE WHEN top_critic_score BETWEEN 0 AND 10 THEN top_critic_score END AS top_critic_score,
         CASE WHEN total_critic_reviews_counted >= 0 THEN total_critic_reviews_counted END AS total_critic_reviews
  FROM critic_scores WHERE movie_title IS NOT NULL
  UNION ALL BY NAME
  SELECT 1 AS priority, title,
         TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS year,
         year IS NULL AS needs_year,
         CASE WHEN audience_average_score BETWEEN 0 AND 10 THEN audience_average_score END AS audience_avg_score,
         CASE WHEN total_audience_ratings >= 0 THEN total_audience_ratings END AS total_audience_ratings,
         CASE WHEN domestic_box_office_gross >= 0 THEN domestic_box_office_gross END AS domestic_gross_usd
  FROM audience_ratings WHERE title IS NOT NULL
  UNION ALL BY NAME
  SELECT 2 AS priority, film_name AS title, year_of_release AS year, false AS needs_year,
         CASE WHEN box_office_gross_usd >= 0 THEN box_office_gross_usd END AS domestic_gross_usd FROM domestic_gross
  UNION ALL BY NAME
  SELECT 2 AS priority, film_name AS title, year_of_release AS year, false AS needs_year,
         CASE WHEN box_office_gross_usd >= 0 THEN box_office_gross_usd END AS international_gross_usd FROM international_gross
  UNION ALL BY NAME
  SELECT 2 AS priority, film_name AS title, year_of_release AS year, false AS needs_year,
         CASE WHEN production_budget_usd > 0 THEN production_budget_usd END AS production_budget_usd,
         CASE WHEN marketing_spend_usd >= 0 THEN marketing_spend_usd END AS marketing_spend_usd FROM film_financials
), named AS (
  SELECT *, trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title FROM delivered
), known AS (
  SELECT DISTINCT norm_title, year FROM named WHERE priority > 0 AND norm_title IS NOT NULL AND year IS NOT NULL
), only_year AS (
  SELECT norm_title, min(year) AS only_year FROM known GROUP BY norm_title HAVING count(*) = 1
), repaired AS (
  SELECT named.* REPLACE (CASE
      WHEN named.year IS NULL THEN only_year
      WHEN priority = 0 AND same.year IS NULL AND (before.year IS NULL) != (after.year IS NULL) THEN coalesce(before.year, after.year)
      ELSE named.year END AS year)
  FROM named LEFT JOIN only_year USING (norm_title)
  LEFT JOIN known same ON same.norm_title = named.norm_title AND same.year = named.year
  LEFT JOIN known before ON before.norm_title = named.norm_title AND before.year = named.year - 1
  LEFT JOIN known after ON after.norm_title = named.norm_title AND after.year = named.year + 1
), kept AS (
  SELECT * FROM repaired WHERE year IS NOT NULL OR NOT needs_year
), {resolve kept catalog}
SELECT * EXCLUDE (norm_title) FROM catalog
