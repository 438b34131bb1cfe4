-- Incremental-refresh catalogue over the rows that arrived at most 60 days after
-- 00:00 UTC of their period (critic file date, snapshot date, report month).
WITH critic AS (
  SELECT 0 AS priority, movie_title AS title, release_year AS year,
         critic_score_percentage AS critic_score_pct, top_critic_score,
         total_critic_reviews_counted AS total_critic_reviews, received_at
  FROM critic_scores WHERE movie_title IS NOT NULL AND release_year IS NOT NULL
    AND NOT coalesce(received_at > strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.[A-Za-z]+$', 1), '%Y-%m-%d')::DATE::TIMESTAMPTZ + INTERVAL 60 DAY, FALSE)
), audience AS (
  SELECT 1 AS priority, title,
         TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS year,
         audience_average_score AS audience_avg_score, total_audience_ratings,
         domestic_box_office_gross AS domestic_gross_usd, received_at
  FROM audience_ratings WHERE title IS NOT NULL AND year IS NOT NULL
    AND NOT coalesce(received_at > snapshot_date::TIMESTAMPTZ + INTERVAL 60 DAY, FALSE)
), box_office AS (
  SELECT 2 AS priority, film_name AS title, year_of_release AS year,
         box_office_gross_usd AS domestic_gross_usd, received_at
  FROM domestic_gross WHERE NOT coalesce(received_at > report_month::TIMESTAMPTZ + INTERVAL 60 DAY, FALSE)
  UNION ALL BY NAME
  SELECT 2 AS priority, film_name AS title, year_of_release AS year,
         box_office_gross_usd AS international_gross_usd, received_at
  FROM international_gross WHERE NOT coalesce(received_at > report_month::TIMESTAMPTZ + INTERVAL 60 DAY, FALSE)
  UNION ALL BY NAME
  SELECT 2 AS priority, film_name AS title, year_of_release AS year,
         production_budget_usd, marketing_spend_usd, received_at
  FROM film_financials
), stacked AS (
  SELECT * FROM critic UNION ALL BY NAME SELECT * FROM audience UNION ALL BY NAME SELECT * FROM box_office
), keyed AS (
  SELECT *, trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title FROM stacked
), newest AS (
  SELECT norm_title, year, priority,
    arg_min(title, (-epoch_us(received_at), title)) FILTER (WHERE title IS NOT NULL) AS title,
    arg_min(critic_score_pct, (-epoch_us(received_at), critic_score_pct)) FILTER (WHERE critic_score_pct IS NOT NULL) AS critic_score_pct,
    arg_min(top_critic_score, (-epoch_us(received_at), top_critic_score)) FILTER (WHERE top_critic_score IS NOT NULL) AS top_critic_score,
    arg_min(total_critic_reviews, (-epoch_us(received_at), total_critic_reviews)) FILTER (WHERE total_critic_reviews IS NOT NULL) AS total_critic_reviews,
    arg_min(audience_avg_score, (-epoch_us(received_at), audience_avg_score)) FILTER (WHERE audience_avg_score IS NOT NULL) AS audience_avg_score,
    arg_min(total_audience_ratings, (-epoch_us(received_at), total_audience_ratings)) FILTER (WHERE total_audience_ratings IS NOT NULL) AS total_audience_ratings,
    arg_min(domestic_gross_usd, (-epoch_us(received_at), domestic_gross_usd)) FILTER (WHERE domestic_gross_usd IS NOT NULL) AS domestic_gross_usd,
    arg_min(international_gross_usd, (-epoch_us(received_at), international_gross_usd)) FILTER (WHERE international_gross_usd IS NOT NULL) AS international_gross_usd,
    arg_min(production_budget_usd, (-epoch_us(received_at), production_budget_usd)) FILTER (WHERE production_budget_usd IS NOT NULL) AS production_budget_usd,
    arg_min(marketing_spend_usd, (-epoch_us(received_at), marketing_spend_usd)) FILTER (WHERE marketing_spend_usd IS NOT NULL) AS marketing_spend_usd
  FROM keyed GROUP BY norm_title, year, priority
), {resolve newest catalog}
SELECT * EXCLUDE (norm_title) FROM catalog ORDER BY year NULLS FIRST, title NULLS FIRST
