-- Critic rows with a title and a year, renamed to the model and padded with NULLs.
SELECT movie_title AS title, release_year AS year, critic_score_percentage AS critic_score_pct,
       top_critic_score, total_critic_reviews_counted AS total_critic_reviews,
       NULL::DOUBLE AS audience_avg_score, NULL::BIGINT AS total_audience_ratings,
       NULL::BIGINT AS domestic_gross_usd, NULL::BIGINT AS international_gross_usd,
       NULL::BIGINT AS production_budget_usd, NULL::BIGINT AS marketing_spend_usd
FROM critic_scores WHERE movie_title IS NOT NULL AND release_year IS NOT NULL
