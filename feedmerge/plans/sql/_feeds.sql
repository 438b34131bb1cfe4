critic AS (
  SELECT 0 AS priority, movie_title AS title, release_year AS year,
         critic_score_percentage AS critic_score_pct, top_critic_score,
         total_critic_reviews_counted AS total_critic_reviews, received_at
  FROM critic_scores WHERE movie_title IS NOT NULL AND release_year IS NOT NULL
), audience AS (
  SELECT 1 AS priority, title,
         TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS year,
         audience_average_score AS audience_avg_score, total_audience_ratings,
         domestic_box_office_gross AS domestic_gross_usd, received_at
  FROM audience_ratings WHERE title IS NOT NULL AND year IS NOT NULL
), box_office AS (
  SELECT 2 AS priority, film_name AS title, year_of_release AS year,
         box_office_gross_usd AS domestic_gross_usd, received_at
  FROM domestic_gross
  UNION ALL BY NAME
  SELECT 2 AS priority, film_name AS title, year_of_release AS year,
         box_office_gross_usd AS international_gross_usd, received_at
  FROM international_gross
  UNION ALL BY NAME
  SELECT 2 AS priority, film_name AS title, year_of_release AS year,
         production_budget_usd, marketing_spend_usd, received_at
  FROM film_financials
), stacked AS (
  SELECT * FROM critic UNION ALL BY NAME SELECT * FROM audience UNION ALL BY NAME SELECT * FROM box_office
), keyed AS (
  SELECT *, trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title FROM stacked
)
