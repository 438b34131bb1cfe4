-- Implausible feed values per table, column and rule, with the smallest offending value.
WITH checks AS (
  SELECT 'critic_scores' AS table_name, 'critic_score_percentage' AS column_name, 'out_of_range' AS rule,
         critic_score_percentage::DOUBLE AS v FROM critic_scores WHERE critic_score_percentage < 0 OR critic_score_percentage > 100
  UNION ALL SELECT 'critic_scores', 'top_critic_score', 'out_of_range', top_critic_score
    FROM critic_scores WHERE top_critic_score < 0 OR top_critic_score > 10
  UNION ALL SELECT 'audience_ratings', 'audience_average_score', 'out_of_range', audience_average_score
    FROM audience_ratings WHERE audience_average_score < 0 OR audience_average_score > 10
  UNION ALL SELECT 'critic_scores', 'total_critic_reviews_counted', 'negative', total_critic_reviews_counted
    FROM critic_scores WHERE total_critic_reviews_counted < 0
  UNION ALL SELECT 'audience_ratings', 'total_audience_ratings', 'negative', total_audience_ratings
    FROM audience_ratings WHERE total_audience_ratings < 0
  UNION ALL SELECT 'audience_ratings', 'domestic_box_office_gross', 'negative', domestic_box_office_gross
    FROM audience_ratings WHERE domestic_box_office_gross < 0
  UNION ALL SELECT 'domestic_gross', 'box_office_gross_usd', 'negative', box_office_gross_usd
    FROM domestic_gross WHERE box_office_gross_usd < 0
  UNION ALL SELECT 'international_gross', 'box_office_gross_usd', 'negative', box_office_gross_usd
    FROM international_gross WHERE box_office_gross_usd < 0
  UNION ALL SELECT 'film_financials', 'production_budget_usd', 'negative', production_budget_usd
    FROM film_financials WHERE production_budget_usd < 0
  UNION ALL SELECT 'film_financials', 'marketing_spend_usd', 'negative', marketing_spend_usd
    FROM film_financials WHERE marketing_spend_usd < 0
  UNION ALL SELECT 'film_financials', 'production_budget_usd', 'zero', production_budget_usd
    FROM film_financials WHERE production_budget_usd = 0
)
SELECT table_name, column_name, rule, count(*) AS bad_rows, min(v) AS example_value FROM checks GROUP BY ALL
