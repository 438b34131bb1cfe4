-- Catalogue films with the histories of their scores, ratings and grosses.
WITH {feeds}, {resolve keyed catalog}, dated AS (
  SELECT movie_title AS title, release_year AS year, file_name, received_at, critic_score_percentage AS critic_score_pct,
         top_critic_score, total_critic_reviews_counted AS total_critic_reviews
  FROM critic_scores WHERE movie_title IS NOT NULL AND release_year IS NOT NULL
  UNION ALL BY NAME
  SELECT title, TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS year,
         snapshot_date, received_at, audience_average_score AS audience_avg_score, total_audience_ratings,
         domestic_box_office_gross AS domestic_gross_usd
  FROM audience_ratings WHERE title IS NOT NULL AND year IS NOT NULL
  UNION ALL BY NAME
  SELECT film_name AS title, year_of_release AS year, report_month, received_at, box_office_gross_usd AS domestic_gross_usd
  FROM domestic_gross
  UNION ALL BY NAME
  SELECT film_name AS title, year_of_release AS year, report_month, received_at, box_office_gross_usd AS international_gross_usd
  FROM international_gross
), periods AS (
  SELECT trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title, year, file_name, snapshot_date, report_month,
    arg_min(critic_score_pct, (-epoch_us(received_at), critic_score_pct)) FILTER (WHERE critic_score_pct IS NOT NULL) AS critic_score_pct,
    arg_min(top_critic_score, (-epoch_us(received_at), top_critic_score)) FILTER (WHERE top_critic_score IS NOT NULL) AS top_critic_score,
    arg_min(total_critic_reviews, (-epoch_us(received_at), total_critic_reviews)) FILTER (WHERE total_critic_reviews IS NOT NULL) AS total_critic_reviews,
    arg_min(audience_avg_score, (-epoch_us(received_at), audience_avg_score)) FILTER (WHERE audience_avg_score IS NOT NULL) AS audience_avg_score,
    arg_min(total_audience_ratings, (-epoch_us(received_at), total_audience_ratings)) FILTER (WHERE total_audience_ratings IS NOT NULL) AS total_audience_ratings,
    arg_min(domestic_gross_usd, (-epoch_us(received_at), domestic_gross_usd)) FILTER (WHERE domestic_gross_usd IS NOT NULL) AS domestic_gross_usd,
    arg_min(international_gross_usd, (-epoch_us(received_at), international_gross_usd)) FILTER (WHERE international_gross_usd IS NOT NULL) AS international_gross_usd
  FROM dated GROUP BY ALL
), histories AS (
  SELECT norm_title, year,
    list((file_name, critic_score_pct, top_critic_score, total_critic_reviews) ORDER BY file_name)
      FILTER (WHERE file_name IS NOT NULL) AS critic_history,
    list((snapshot_date, audience_avg_score, total_audience_ratings, domestic_gross_usd) ORDER BY snapshot_date)
      FILTER (WHERE snapshot_date IS NOT NULL) AS audience_history,
    list((report_month, domestic_gross_usd, international_gross_usd) ORDER BY report_month)
      FILTER (WHERE report_month IS NOT NULL) AS gross_history
  FROM periods GROUP BY norm_title, year
)
SELECT catalog.* EXCLUDE (norm_title), coalesce(critic_history, []) AS critic_history,
       coalesce(audience_history, []) AS audience_history, coalesce(gross_history, []) AS gross_history
FROM catalog LEFT JOIN histories
  ON catalog.norm_title IS NOT DISTINCT FROM histories.norm_title AND catalog.year IS NOT DISTINCT FROM histories.year
