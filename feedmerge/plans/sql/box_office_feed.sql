-- Box-office parts fully outer-joined on raw title and year.
SELECT film_name AS title, year_of_release AS year,
       NULL::DOUBLE AS critic_score_pct, NULL::DOUBLE AS top_critic_score, NULL::BIGINT AS total_critic_reviews,
       NULL::DOUBLE AS audience_avg_score, NULL::BIGINT AS total_audience_ratings,
       d.box_office_gross_usd AS domestic_gross_usd, i.box_office_gross_usd AS international_gross_usd,
       production_budget_usd, marketing_spend_usd
FROM domestic_gross d
FULL JOIN international_gross i USING (film_name, year_of_release)
FULL JOIN film_financials f USING (film_name, year_of_release)
