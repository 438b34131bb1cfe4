@OUT@ AS (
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
  FROM @IN@ GROUP BY norm_title, year, priority
)
