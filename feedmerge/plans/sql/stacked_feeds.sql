-- The three conformed feeds with their priority, box office as the joined feed.
WITH bo AS (
  SELECT film_name AS title, year_of_release AS year,
         d.box_office_gross_usd AS domestic_gross_usd, i.box_office_gross_usd AS international_gross_usd,
         production_budget_usd, marketing_spend_usd
  FROM domestic_gross d
  FULL JOIN international_gross i USING (film_name, year_of_release)
  FULL JOIN film_financials f USING (film_name, year_of_release)
)
SELECT movie_title AS title, release_year AS year, critic_score_percentage AS critic_score_pct, top_critic_score,
       total_critic_reviews_counted AS total_critic_reviews, NULL::DOUBLE AS audience_avg_score,
       NULL::BIGINT AS total_audience_ratings, NULL::BIGINT AS domestic_gross_usd,
       NULL::BIGINT AS international_gross_usd, NULL::BIGINT AS production_budget_usd,
       NULL::BIGINT AS marketing_spend_usd, 0 AS priority
FROM critic_scores WHERE movie_title IS NOT NULL AND release_year IS NOT NULL
UNION ALL
SELECT title, TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER),
       NULL, NULL, NULL, audience_average_score, total_audience_ratings, domestic_box_office_gross,
       NULL, NULL, NULL, 1
FROM audience_ratings WHERE title IS NOT NULL AND year IS NOT NULL
UNION ALL
SELECT title, year, NULL, NULL, NULL, NULL, NULL, domestic_gross_usd, international_gross_usd,
       production_budget_usd, marketing_spend_usd, 2
FROM bo
