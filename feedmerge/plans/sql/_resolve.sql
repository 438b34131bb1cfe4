@OUT@_merged AS (
  SELECT norm_title, year,
    arg_min(title, (priority, title)) FILTER (WHERE title IS NOT NULL) AS title,
    arg_min(critic_score_pct, (priority, critic_score_pct)) FILTER (WHERE critic_score_pct IS NOT NULL) AS critic_score_pct,
    arg_min(top_critic_score, (priority, top_critic_score)) FILTER (WHERE top_critic_score IS NOT NULL) AS top_critic_score,
    arg_min(total_critic_reviews, (priority, total_critic_reviews)) FILTER (WHERE total_critic_reviews IS NOT NULL) AS total_critic_reviews,
    arg_min(audience_avg_score, (priority, audience_avg_score)) FILTER (WHERE audience_avg_score IS NOT NULL) AS audience_avg_score,
    arg_min(total_audience_ratings, (priority, total_audience_ratings)) FILTER (WHERE total_audience_ratings IS NOT NULL) AS total_audience_ratings,
    arg_min(domestic_gross_usd, (priority, domestic_gross_usd)) FILTER (WHERE domestic_gross_usd IS NOT NULL) AS domestic_gross_usd,
    arg_min(international_gross_usd, (priority, international_gross_usd)) FILTER (WHERE international_gross_usd IS NOT NULL) AS international_gross_usd,
    arg_min(production_budget_usd, (priority, production_budget_usd)) FILTER (WHERE production_budget_usd IS NOT NULL) AS production_budget_usd,
    arg_min(marketing_spend_usd, (priority, marketing_spend_usd)) FILTER (WHERE marketing_spend_usd IS NOT NULL) AS marketing_spend_usd
  FROM @IN@ GROUP BY norm_title, year
), @OUT@_costed AS (
  SELECT *,
    CASE WHEN domestic_gross_usd::HUGEINT + international_gross_usd BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN (domestic_gross_usd::HUGEINT + international_gross_usd)::BIGINT END AS worldwide_gross_usd,
    coalesce(production_budget_usd, 0)::HUGEINT + coalesce(marketing_spend_usd, 0) AS cost
  FROM @OUT@_merged
), @OUT@ AS (
  SELECT norm_title, title, year, critic_score_pct, top_critic_score, total_critic_reviews,
         audience_avg_score, total_audience_ratings, domestic_gross_usd, international_gross_usd,
         production_budget_usd, marketing_spend_usd, worldwide_gross_usd,
         CASE WHEN cost > 0 AND cost <= 9223372036854775807 AND worldwide_gross_usd IS NOT NULL THEN
           CAST(sign(worldwide_gross_usd::HUGEINT - cost)
                * ((abs(worldwide_gross_usd::HUGEINT - cost) * 20000 + cost) // (2 * cost)) AS DOUBLE) / 10000
         END AS roi
  FROM @OUT@_costed
)
