-- Audience rows with a title and a year text; the year is parsed leniently.
SELECT title,
       TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS year,
       NULL::DOUBLE AS critic_score_pct, NULL::DOUBLE AS top_critic_score, NULL::BIGINT AS total_critic_reviews,
       audience_average_score AS audience_avg_score, total_audience_ratings,
       domestic_box_office_gross AS domestic_gross_usd, NULL::BIGINT AS international_gross_usd,
       NULL::BIGINT AS production_budget_usd, NULL::BIGINT AS marketing_spend_usd
FROM audience_ratings WHERE title IS NOT NULL AND year IS NOT NULL
